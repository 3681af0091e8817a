"""Data checks that return the offending rows.

Parquet enforces neither keys nor NOT NULL nor lengths, so these checks
stand in for the declared constraints.  Each check is a grouped aggregation
or an anti-join, reduced map-side before any shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metricloom.plans.semantic import Relationship, SemanticModel
from metricloom.sources.catalog import TableSpec


def key_violations(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keys held by more than one row, and keys with a NULL part.

    ``row_count`` counts rows with the key; ``distinct_rows`` counts distinct
    full rows among them (1 means exact re-deliveries).  Rows are first
    collapsed to distinct full rows with their multiplicity, so the second
    grouping sees at most one row per distinct version.
    """
    versions = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_mult"))
    per_key = versions.groupBy(*keys).agg(
        F.sum("_mult").cast("bigint").alias("row_count"), F.count(F.lit(1)).cast("bigint").alias("distinct_rows")
    )
    any_null = None
    for k in keys:
        any_null = F.col(k).isNull() if any_null is None else (any_null | F.col(k).isNull())
    return per_key.filter((F.col("row_count") > 1) | any_null)


def key_profile(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row: rows read, rows with a NULL key part, rows sharing a non-NULL key."""
    any_null = None
    for k in keys:
        any_null = F.col(k).isNull() if any_null is None else (any_null | F.col(k).isNull())
    per_key = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    return per_key.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("row_count"),
        F.coalesce(F.sum(F.when(any_null, F.col("_n"))), F.lit(0)).cast("bigint").alias("null_key_rows"),
        F.coalesce(F.sum(F.when(~any_null & (F.col("_n") > 1), F.col("_n"))), F.lit(0)).cast("bigint").alias("duplicate_key_rows"),
    )


def orphans(model: SemanticModel, relationship: Relationship) -> DataFrame:
    """Non-NULL foreign key values of the child that match no parent row.

    The child is reduced to one row per foreign key value (with its row
    count) before the anti-join, so a hot key costs one row.
    """
    r = relationship
    child = model.frames[r.child]
    parent = model.frames[r.parent].select(F.col(r.parent_key).alias("_pk"))
    per_key = (
        child.filter(F.col(r.foreign_key).isNotNull())
        .groupBy(F.col(r.foreign_key).alias("_fk"))
        .agg(F.count(F.lit(1)).alias("child_rows"))
    )
    missing = per_key.join(parent, per_key["_fk"] == parent["_pk"], "left_anti")
    return missing.select(
        F.lit(r.name).alias("relationship"),
        F.col("_fk").cast("bigint").alias("foreign_key"),
        F.col("child_rows").cast("bigint"),
    )


def all_orphans(model: SemanticModel) -> DataFrame:
    out = None
    for r in model.relationships:
        o = orphans(model, r)
        out = o if out is None else out.unionByName(o)
    return out


def constraint_violations(
    df: DataFrame, spec: TableSpec, report: Sequence[str] | None = None, unique_within: Sequence[str] = ()
) -> DataFrame:
    """One row per (row, rule) broken, rules as ``null_<col>``, ``long_<col>``, ``duplicate_key``.

    ``report`` names the columns copied to the output (default: the key).
    Lengths count characters.  ``duplicate_key`` marks every row whose
    non-NULL key is shared with another row (within ``unique_within`` groups
    when given); it needs one aggregation on the key.
    """
    report = list(report or spec.keys)
    rules = []
    for c in spec.columns:
        if c.required:
            rules.append(F.when(F.col(c.name).isNull(), F.lit(f"null_{c.name}")))
        if c.max_length is not None:
            rules.append(F.when(F.char_length(c.name) > c.max_length, F.lit(f"long_{c.name}")))
    flagged = df.select(*report, F.explode(F.filter(F.array(*rules), lambda x: x.isNotNull())).alias("rule"))
    if not spec.keys:
        return flagged
    group = [*unique_within, *spec.keys]
    nonnull = None
    for k in spec.keys:
        nonnull = F.col(k).isNotNull() if nonnull is None else (nonnull & F.col(k).isNotNull())
    dup_keys = df.filter(nonnull).groupBy(*group).agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > 1).drop("_n")
    dups = df.join(dup_keys, group, "left_semi").select(*report, F.lit("duplicate_key").alias("rule"))
    return flagged.unionByName(dups)


def unexpected_values(df: DataFrame, table_name: str, column: str, allowed: Sequence[str]) -> DataFrame:
    """Values of ``column`` outside ``allowed`` (exact comparison), with row counts."""
    return (
        df.filter(F.col(column).isNotNull() & ~F.col(column).isin(list(allowed)))
        .groupBy(F.col(column).cast("string").alias("value"))
        .agg(F.count(F.lit(1)).cast("bigint").alias("row_count"))
        .select(F.lit(table_name).alias("table_name"), F.lit(column).alias("column_name"), "value", "row_count")
    )


def reconcile(name: str, actual: DataFrame, expected: DataFrame) -> DataFrame:
    """Row and mismatch counts of two answers compared as multisets of rows.

    Both answers are read once: equal rows are counted on either side, and
    the surplus of one side is missing from or extra in the other.
    """
    columns = expected.columns
    sides = expected.withColumn("_e", F.lit(1)).withColumn("_a", F.lit(0)).union(
        actual.toDF(*columns).withColumn("_e", F.lit(0)).withColumn("_a", F.lit(1))
    )
    rows = sides.groupBy(*columns).agg(F.sum("_e").alias("_e"), F.sum("_a").alias("_a"))

    def total(value) -> Column:
        return F.coalesce(F.sum(value), F.lit(0)).cast("bigint")

    return rows.agg(
        F.lit(name).alias("query_name"),
        total(F.col("_e")).alias("row_count"),
        total(F.greatest(F.col("_e") - F.col("_a"), F.lit(0))).alias("missing_rows"),
        total(F.greatest(F.col("_a") - F.col("_e"), F.lit(0))).alias("extra_rows"),
    )
