"""Table maintenance: validation, upsert, change preview, newest-version merge, evolution.

All operators are joins and aggregations keyed on the table key, so they
partition by key and never gather a table in one task.  "Latest version"
choices use ``max_by`` over an ordering struct, an aggregate with map-side
partial results, rather than a window that sorts every version.
"""

from __future__ import annotations

import dataclasses

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from metricloom.sources.catalog import ColumnSpec, TableSpec


def rule_violations(df: DataFrame, spec: TableSpec, report: Sequence[str], within: Sequence[str] = ()) -> DataFrame:
    """One row per (row, rule): NULL required columns, over-long strings, repeated keys.

    Rules are named ``null_<column>``, ``long_<column>`` and
    ``duplicate_key``; a key repeats when another row (within the ``within``
    groups, if given) has the same non-NULL key.  ``report`` columns are
    copied to the output.
    """
    from metricloom.operators.checks import constraint_violations

    return constraint_violations(df, spec, report, unique_within=within)


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column], values: Sequence[str]) -> DataFrame:
    """For each key, the ``values`` of the row with the greatest ``order`` tuple."""
    ordering = F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order)])
    picked = df.groupBy(*keys).agg(F.max_by(F.struct(*values), ordering).alias("_v"))
    return picked.select(*keys, *[F.col(f"_v.{v}").alias(v) for v in values])


def local_time(moment: dt.datetime) -> Column:
    """``moment`` as a timestamp without time zone, whatever the session's zone is."""
    return F.lit(moment.isoformat(sep=" ")).cast("timestamp_ntz")


def upsert(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    update: Sequence[str],
    touch: str | None = None,
    now: dt.datetime | Column | None = None,
) -> DataFrame:
    """Merge ``source`` (unique on ``keys``) into ``target``.

    A key on both sides takes the source's ``update`` columns; a key only in
    the source is inserted; a key only in the target is kept unchanged
    (there is no delete).  Updated and inserted rows get ``touch = now``
    (the current local time when ``now`` is None), changed or not.  The side
    is chosen by a presence marker, so a NULL from the source overwrites.
    Source rows that share a key are an error.
    """
    now_col = F.localtimestamp() if now is None else (now if isinstance(now, Column) else local_time(now))
    copies = F.count("*").over(Window.partitionBy(*keys))
    once = F.when(copies > 1, F.raise_error(F.lit("source rows share a key")).cast("boolean")).otherwise(F.lit(True))
    src = source.select(*keys, *[F.col(c).alias(f"_s_{c}") for c in update], once.alias("_in_src"))
    joined = target.join(src, list(keys), "full_outer")
    in_src = F.coalesce(F.col("_in_src"), F.lit(False))
    cols = []
    for c in target.columns:
        if c in keys:
            cols.append(F.col(c))
        elif c in update:
            cols.append(F.when(in_src, F.col(f"_s_{c}")).otherwise(F.col(c)).alias(c))
        elif c == touch:
            cols.append(F.when(in_src, now_col.cast(target.schema[c].dataType)).otherwise(F.col(c)).alias(c))
        else:
            cols.append(F.col(c))
    return joined.select(*cols)


def merge_preview(target: DataFrame, source: DataFrame, keys: Sequence[str], compare: Sequence[str]) -> DataFrame:
    """Label each key as insert, update, unchanged or target_only before a load.

    Values are compared exactly and NULL-safely; the source must be unique
    on ``keys``.
    """
    t = target.select(*keys, *[F.col(c).alias(f"_t_{c}") for c in compare]).withColumn("_in_t", F.lit(True))
    s = source.select(*keys, *[F.col(c).alias(f"_s_{c}") for c in compare]).withColumn("_in_s", F.lit(True))
    j = t.join(s, list(keys), "full_outer")
    same = None
    for c in compare:
        eq = F.col(f"_t_{c}").eqNullSafe(F.col(f"_s_{c}"))
        same = eq if same is None else (same & eq)
    action = (
        F.when(F.col("_in_t").isNull(), "insert")
        .when(F.col("_in_s").isNull(), "target_only")
        .when(same, "unchanged")
        .otherwise("update")
    )
    return j.select(*keys, action.alias("action"))


def evolve(df: DataFrame, spec: TableSpec, allow_drop: bool = False) -> DataFrame:
    """Migrate stored rows to a changed declared schema.

    New columns are back-filled with their default (or NULL), changed types
    are cast, and columns missing from ``spec`` are refused unless
    ``allow_drop``.
    """
    dropped = [c for c in df.columns if c not in spec.column_names]
    if dropped and not allow_drop:
        raise ValueError(f"the new schema drops columns {dropped}; pass allow_drop=True to allow it")
    return spec.conform(df)


def with_column(spec: TableSpec, column: ColumnSpec) -> TableSpec:
    """``spec`` with one more column (a schema change to evolve to)."""
    return dataclasses.replace(spec, columns=(*spec.columns, column))
