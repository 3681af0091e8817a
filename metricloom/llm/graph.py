"""Connected components of an edge table, without ever gathering a component."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metricloom.llm.storage import stored


def components(edges: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``edges(a, b)`` that is not its component's smallest.

    Alternating star contraction: every node links its larger neighbours to
    its smallest one, then its smaller neighbours, until only stars around
    the smallest nodes remain.  The number of steps grows with the logarithm
    of the component's size.  Each step is written to the shared work folder.
    """
    tidy = lambda df: df.where("a <> b").selectExpr("greatest(a, b) a", "least(a, b) b").distinct()
    mark = lambda df: df.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
    current = stored(tidy(edges), "edges")
    before = mark(current)
    while before[0]:
        both = current.unionByName(current.selectExpr("b a", "a b"))
        least = both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("m"))
        large = both.join(least, "a").where("b > a").selectExpr("b a", "m b").distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").selectExpr("b a", "m b").unionByName(least.selectExpr("a", "m b"))
        current = stored(tidy(small), "edges")
        now = mark(current)
        if now == before:
            break
        before = now
    return current.selectExpr("a node", "b root")
