"""Rules of the knowledge-base table: valid versions, batches and the newest-version merge."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metricloom.operators.tables import latest_per_key, rule_violations
from metricloom.sources.catalog import ColumnSpec, TableSpec
from pyspark.sql import types as T

KB_COLUMNS = ("doc_id", "title", "content", "category", "last_updated")
KB_VALUES = ("title", "content", "category")

# A delivered version must satisfy the table's declaration to be applied.
CHANGE_RULES = TableSpec(
    "kb_article_changes",
    (
        ColumnSpec("doc_id", T.StringType(), required=True, max_length=100),
        ColumnSpec("title", T.StringType(), required=True, max_length=500),
        ColumnSpec("content", T.StringType(), required=True),
        ColumnSpec("category", T.StringType(), required=True, max_length=100),
    ),
    keys=("doc_id",),
)


def distinct_changes(changes: DataFrame) -> DataFrame:
    """One row per ``change_id`` (replayed deliveries are identical copies)."""
    return changes.dropDuplicates(["change_id"])


def batch_violations(changes: DataFrame) -> DataFrame:
    """``(change_id, batch_id, doc_id, rule)`` for every rule a delivered version breaks.

    ``duplicate_key`` marks versions whose doc_id occurs in another version
    of the same batch.
    """
    return rule_violations(distinct_changes(changes), CHANGE_RULES, ["change_id", "batch_id", "doc_id"], within=["batch_id"]).distinct()


def is_valid_version(require_timestamp: bool = True) -> Column:
    """A version that may be applied: required values present, lengths within limits."""
    ok = (
        F.col("doc_id").isNotNull()
        & F.col("title").isNotNull()
        & F.col("content").isNotNull()
        & F.col("category").isNotNull()
        & F.coalesce((F.char_length("doc_id") <= 100) & (F.char_length("title") <= 500) & (F.char_length("category") <= 100), F.lit(False))
    )
    if require_timestamp:
        ok = ok & F.col("last_updated").isNotNull()
    return ok


def refusal_reasons() -> Column:
    """The sorted rules that a version breaks by itself, named as in :func:`batch_violations`."""
    missing = {f"null_{c}": F.col(c).isNull() for c in KB_COLUMNS}
    long = {f"long_{c.name}": F.char_length(c.name) > c.max_length for c in CHANGE_RULES.columns if c.max_length}
    return F.sort_array(F.array_compact(F.array(*[F.when(broken, F.lit(rule)) for rule, broken in {**missing, **long}.items()])))


def with_reasons(versions: DataFrame, violations: DataFrame) -> DataFrame:
    """Delivered versions with ``reasons``, the sorted rules each one breaks (empty when none)."""
    reasons = violations.groupBy("change_id").agg(F.sort_array(F.collect_set("rule")).alias("reasons"))
    none = F.array().cast("array<string>")
    return versions.join(reasons, "change_id", "left").withColumn("reasons", F.coalesce("reasons", none))


def valid_batches_latest(changes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split delivered batches into rejected and accepted.

    Returns ``(latest, rejected)``: for each doc_id the version of the
    highest accepted batch that holds it, and every version of every rejected
    batch with its ``reasons``.  A batch is rejected whole when any of its
    versions breaks a rule, so ``reasons`` may be empty.
    """
    dedup = distinct_changes(changes)
    viol = batch_violations(dedup)
    bad_batches = viol.select("batch_id").distinct()
    accepted = dedup.join(bad_batches, "batch_id", "left_anti")
    latest = latest_per_key(accepted, ["doc_id"], [F.col("batch_id"), F.col("change_id")], list(KB_VALUES))
    rejected = with_reasons(dedup.join(bad_batches, "batch_id", "left_semi"), viol)
    return latest, rejected


def newest_versions(versions: DataFrame, values: Sequence[str]) -> DataFrame:
    """``doc_id, last_updated`` and ``values`` of the newest version of each document.

    ``versions`` holds stored rows, whose ``change_id`` is NULL, and valid
    changes.  The greatest ``last_updated`` wins, a NULL one is oldest; on equal
    timestamps a change beats the stored row and the greater ``change_id``
    wins.  The rule is a maximum, so arrival order, batch
    boundaries and replays do not change the result.
    """
    order = [
        F.col("last_updated").isNotNull(),
        F.coalesce(F.col("last_updated"), F.lit(dt.datetime(1, 1, 1)).cast("timestamp_ntz")),
        F.col("change_id").isNotNull(),
        F.coalesce(F.col("change_id"), F.lit(0).cast("bigint")),
    ]
    return latest_per_key(versions, ["doc_id"], order, [*values, "last_updated"])


def newest_valid_change(changes: DataFrame) -> DataFrame:
    """Per doc_id, the newest valid version: greatest last_updated, then change_id."""
    valid = distinct_changes(changes).filter(is_valid_version())
    return latest_per_key(
        valid, ["doc_id"], [F.col("last_updated"), F.col("change_id")], ["change_id", "content", "last_updated", "arrived_at"]
    )


def applied(stored: DataFrame, changes: DataFrame) -> DataFrame:
    """The table after all valid ``changes``: the newest version of each document."""
    valid = changes.filter(is_valid_version()).select(*KB_COLUMNS, "change_id")
    before = stored.select(*KB_COLUMNS, F.lit(None).cast("bigint").alias("change_id"))
    return newest_versions(before.unionByName(valid), KB_VALUES).select(*KB_COLUMNS)
