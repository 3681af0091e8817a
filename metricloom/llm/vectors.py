"""What both vector searches share: clean and distinct vectors, scanning shards, top-k merging.

Equal vectors have equal scores, and ties go to the smaller id, so a query's
``k`` best rows never include more than the ``k + 1`` smallest ids of one
vector (one may be the query itself).  Each distinct vector is therefore
indexed and searched once, however many rows hold it, and results stay exact.
"""

from __future__ import annotations

import functools
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SHARD_ROWS = 50_000  # vectors that one task holds in memory at a time


def lengths(table: DataFrame) -> list[int]:
    """The different lengths of the table's vectors."""
    sizes = table.select(F.size("embedding").alias("n")).where("n > 0").distinct()
    return sorted(r["n"] for r in sizes.collect())


def each_length(search: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """``search(table, ...)`` among vectors of equal length; others cannot be compared.

    A table normally has one length, and is then searched as it is.
    """

    @functools.wraps(search)
    def run(table: DataFrame, *args, **options) -> DataFrame:
        found = lengths(table)
        if len(found) < 2:
            return search(table, *args, **options)
        return functools.reduce(DataFrame.unionByName, [search(table.where(F.size("embedding") == n), *args, **options) for n in found])

    return run


def finite_vectors(table: DataFrame, *keep: str) -> DataFrame:
    """``vec_id, v, *keep``: the rows of an embeddings table that have a vector, as doubles.

    NULL and empty vectors and those with a NULL or non-finite component take
    no part.
    """
    finite = lambda x: F.coalesce(x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False))
    rows = table.selectExpr("cast(vec_id as long) vec_id", "cast(embedding as array<double>) v", *keep)
    return rows.where((F.size("v") > 0) & F.forall("v", finite))


def clean_vectors(table: DataFrame, value: Callable[[Column], Column] = lambda x: x) -> DataFrame:
    """``vec_id, v`` of the rows with an id and a usable vector, each component passed through ``value``."""
    return finite_vectors(table).where("vec_id is not null").select("vec_id", F.transform("v", value).alias("v"))


def distinct_vectors(vectors: DataFrame, k: int) -> DataFrame:
    """``rep, v, ids``: each distinct vector, its smallest id, and its ``k + 1`` smallest ids.

    Repeated rows count once.  The limit is applied before the shuffle too, so
    a vector that fills a third of the table sends few rows.
    """
    place = F.dense_rank().over(Window.partitionBy("v").orderBy("vec_id"))
    few = vectors.withColumn("place", place).where(F.col("place") <= k + 1)
    return few.groupBy("v").agg(F.sort_array(F.collect_set("vec_id")).alias("ids")).select(
        F.col("ids")[0].alias("rep"), "v", "ids"
    )


def matrix(column: pa.Array) -> np.ndarray:
    """A list column of equal lengths as a two-dimensional array."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1) if len(column) else np.empty((0, 1))


def drawn_vectors(distinct: DataFrame, n: int) -> np.ndarray:
    """At most ``n`` of the distinct vectors, chosen by a hash of their id, as an array."""
    rows = distinct.select("v").orderBy(F.xxhash64("rep")).limit(n).collect()
    return np.array([r["v"] for r in rows]) if rows else np.empty((0, 1))


def scan_shards(
    index: DataFrame, queries: DataFrame, prepare: Callable[[np.ndarray, np.ndarray], Callable], score: str = "double"
) -> DataFrame:
    """Search ``queries(shard, id, v)`` in the parts of ``index(shard, id, v)`` they name.

    A task gathers one shard of the index, which has a bounded size, calls
    ``prepare(ids, vectors)`` on it, and passes the shard's queries to the
    result as they stream by.  That yields, for a query's vector, the ids and
    scores of its best entries.  Returns ``query, rep, score``.
    """
    rows = (
        index.selectExpr("shard", "0 kind", "id", "v")
        .unionByName(queries.selectExpr("shard", "1 kind", "id", "v"))
        .repartition("shard")
        .sortWithinPartitions("shard", "kind")
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, ids, parts, search = None, [], [], None
        for batch in batches:
            if not batch.num_rows:
                continue
            shards, kinds = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            changes = np.flatnonzero((shards[1:] != shards[:-1]) | (kinds[1:] != kinds[:-1])) + 1
            out: list[tuple[int, int, float]] = []
            for start, end in zip([0, *changes], [*changes, len(shards)]):
                part = batch.slice(start, end - start)
                if shards[start] != current:
                    current, ids, parts, search = shards[start], [], [], None
                if kinds[start] == 0:
                    ids.append(part.column(2).to_numpy())
                    parts.append(matrix(part.column(3)))
                elif parts:
                    search = search or prepare(np.concatenate(ids), np.concatenate(parts))
                    for query, vector in zip(part.column(2).to_pylist(), matrix(part.column(3))):
                        found, scores = search(vector)
                        out += [(query, int(i), s) for i, s in zip(found, scores)]
            kind = pa.int64() if score == "long" else pa.float64()
            yield pa.RecordBatch.from_arrays(
                [pa.array([o[0] for o in out], pa.int64()), pa.array([o[1] for o in out], pa.int64()),
                 pa.array([int(o[2]) if score == "long" else float(o[2]) for o in out], kind)],
                ["query", "rep", "score"],
            )

    return rows.mapInArrow(run, f"query long, rep long, score {score}")


def best(ids: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` highest scores, ties to the smaller id."""
    order = np.lexsort((ids, -scores))[:k]
    return ids[order], scores[order]


def rank_neighbours(hits: DataFrame, distinct: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The ``k`` best rows of each query from the best distinct vectors.

    ``hits(query, rep, score)`` are found for distinct query vectors,
    ``queries(vec_id, query)`` says which query vector each query row has;
    repeated rows are one query.  Returns ``query_id, rank, vec_id, score``; a row is never its own neighbour.
    """
    first = lambda n, by, *order: F.row_number().over(Window.partitionBy(by).orderBy(F.desc("score"), *order)) <= n
    few = hits.dropDuplicates(["query", "rep"]).withColumn("keep", first(k + 1, "query", "rep")).where("keep").drop("keep")
    rows = few.join(distinct.select("rep", "ids"), "rep").select("query", "score", F.explode("ids").alias("other"))
    rows = rows.withColumn("keep", first(k + 1, "query", "other")).where("keep").drop("keep")
    own = rows.join(queries.selectExpr("vec_id query_id", "query").distinct(), "query").where("other <> query_id")
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "other"))
    return own.withColumn("rank", place).where(F.col("rank") <= k).select(
        "query_id", "rank", F.col("other").alias("vec_id"), "score"
    )
