"""Reading input tables and cutting lineage through the shared work folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from metricloom.runtime import fresh_dir


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` below ``tables_dir``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def high_number(column: str) -> Column:
    """A number made from ``column``, above all usual ids."""
    high = F.lit(1 << 62)
    return F.pmod(F.xxhash64(column), high) + high


def document_key() -> Column:
    """``doc_id`` as a long; a document without id gets a high number made from its text."""
    return F.coalesce(F.col("doc_id").cast("long"), high_number("text"))


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once as Parquet in the shared work folder and read back.

    Later stages then read the files instead of recomputing the plan, also
    after executors are lost.
    """
    path = fresh_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


MOST_LISTED = 50_000_000  # keys whose filter, of about 4 bytes each, is sent to all executors


def possibly_listed(rows: DataFrame, listed: DataFrame) -> DataFrame:
    """``rows(key, ...)`` with ``maybe``: true for every key in ``listed(key)``, and for one in eight others.

    Each listed key sets one bit of a filter that is broadcast.  A join of wide
    rows to the list then only needs to shuffle those that may be in it.  A list
    too long for the filter makes ``maybe`` true for all rows.
    """
    n = listed.count()
    if n > MOST_LISTED:
        return rows.withColumn("maybe", F.lit(True))
    slot = F.pmod(F.xxhash64("key"), F.lit(64 * (n // 8 + 1)).cast("long"))
    bits = listed.select(slot.alias("slot")).groupBy(F.expr("slot div 64").alias("word")).agg(F.expr("bit_or(shiftleft(1L, int(slot % 64)))").alias("bits"))
    placed = rows.withColumn("slot", slot).withColumn("word", F.expr("slot div 64")).join(F.broadcast(bits), "word", "left")
    return placed.withColumn("maybe", F.expr("coalesce(getbit(bits, int(slot % 64)) = 1, false)")).drop("slot", "word", "bits")
