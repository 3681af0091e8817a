"""Top-k without a full sort."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n(df: DataFrame, order: Sequence[Column], n: int = 10, rank_col: str = "rank") -> DataFrame:
    """The first ``n`` rows of ``df`` under ``order``, numbered 1..n in ``rank_col``.

    ``orderBy().limit()`` plans as a per-partition top-n followed by a merge
    of at most ``n`` rows per partition, so no task sorts the whole input.
    The numbering window then runs over those ``n`` rows only.
    """
    if n < 0:
        raise ValueError("n must be non-negative")
    head = df.orderBy(*order).limit(n)
    return head.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int")).orderBy(rank_col)


def top_n_per_group(
    df: DataFrame, group: Sequence[str], order: Sequence[Column], n: int, rank_col: str = "rank"
) -> DataFrame:
    """The first ``n`` rows of each group, numbered 1..n.

    Filtering directly on ``row_number`` lets Spark insert a partial
    per-partition limit before the shuffle (a window group limit), so each
    group ships at most ``n`` rows per input partition.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w).cast("int")).filter(F.col(rank_col) <= n)
