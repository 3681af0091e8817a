"""Joins that stay balanced when a few keys hold a large share of the rows.

A large fact table joined to its parent on a foreign key sends every row of
one key to one task.  :func:`salted_join` counts rows per key (a partially
aggregated pass over the key column), spreads each hot key's rows over
several salt values and replicates only the matching parent rows, so a hot
key's work is split over as many tasks as its size needs.

The hot-key table is broadcast.  Its size is bounded by construction: a key
is hot only when it holds more than ``rows_per_task`` rows, so there are at
most ``rows / rows_per_task`` hot keys (a million keys for 10^12 rows at the
default).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROWS_PER_TASK = 1_000_000
NULL_SALTS = 1 << 20  # values that rows without a key are spread over


def hot_keys(df: DataFrame, key: str, rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """``(_hk, _salts)`` for keys holding more than ``rows_per_task`` rows."""
    counts = df.filter(F.col(key).isNotNull()).groupBy(F.col(key).alias("_hk")).agg(F.count(F.lit(1)).alias("_n"))
    return counts.filter(F.col("_n") > rows_per_task).select(
        "_hk", F.ceil(F.col("_n") / F.lit(rows_per_task)).cast("int").alias("_salts")
    )


def salted_join(
    big: DataFrame,
    small: DataFrame,
    big_key: str,
    small_key: str,
    how: str = "left",
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Join ``big`` to ``small`` (unique on ``small_key``) on an equal key.

    Result columns are those of ``big`` followed by those of ``small``;
    ``how`` is ``inner`` or ``left``.  Rows of a hot key get a salt from a
    hash of the whole row, so a retried task assigns the same salts.  Rows
    with a NULL key match nothing and are spread over all tasks.
    """
    if how not in ("inner", "left"):
        raise ValueError("salted_join supports inner and left joins")
    hot = F.broadcast(hot_keys(big, big_key, rows_per_task))
    row_hash = F.xxhash64(*[F.col(c) for c in big.columns])
    big_s = (
        big.join(hot, F.col(big_key) == F.col("_hk"), "left")
        .withColumn(
            "_salt",
            F.when(F.col(big_key).isNull(), F.pmod(row_hash, F.lit(NULL_SALTS)).cast("int"))
            .when(F.col("_salts").isNull(), F.lit(0))
            .otherwise(F.pmod(row_hash, F.col("_salts")).cast("int")),
        )
        .drop("_hk", "_salts")
    )
    small_s = (
        small.join(hot, F.col(small_key) == F.col("_hk"), "left")
        .withColumn(
            "_salt_r",
            F.explode(
                F.when(F.col("_salts").isNull(), F.array(F.lit(0))).otherwise(F.sequence(F.lit(0), F.col("_salts") - 1))
            ),
        )
        .drop("_hk", "_salts")
    )
    cond = (big_s[big_key] == small_s[small_key]) & (big_s["_salt"] == small_s["_salt_r"])
    return big_s.join(small_s, cond, how).drop("_salt", "_salt_r")
