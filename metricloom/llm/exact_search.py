"""Exact top-k search by inner product with a pivot-distance index.

Every vector is keyed by its nearest pivot and its distance from it.  Around
one pivot, vectors in order of distance form rings (annuli).  For a query at
distance ``d`` from the pivot, a vector at distance ``r`` is at least
``|d - r|`` away, so its inner product with the query is at most
``(|q|^2 + |v|^2 - (d - r)^2) / 2``.  A search starts at the ring the query
lies in and expands both ways until this bound falls below the k-th best
score.  The bound of a whole pivot decides whether a query goes there at all.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metricloom.llm.storage import stored
from metricloom.llm.vectors import SHARD_ROWS, best, clean_vectors, distinct_vectors, drawn_vectors, each_length, matrix, rank_neighbours, scan_shards

PIVOTS = 32
SAMPLE = 2_000  # vectors from which pivots and first score thresholds are taken
RING = 256  # vectors compared at once
SLACK = 1e-9  # relative allowance for rounding in the bounds


def quantized(x: Column) -> Column:
    """``floor(1024 * x)``."""
    return F.floor(x * 1024).cast("double")


def _ring_search(pivot_of: np.ndarray, k: int):
    """Search within one shard, all of whose vectors have the same nearest pivot."""

    def prepare(ids: np.ndarray, vectors: np.ndarray):
        pivot = pivot_of[((vectors[:1, None] - pivot_of[None]) ** 2).sum(axis=2).argmin()]
        radius = np.sqrt(((vectors - pivot) ** 2).sum(axis=1))
        order = np.argsort(radius, kind="stable")
        ids, vectors, radius = ids[order], vectors[order], radius[order]
        starts = np.arange(0, len(ids), RING)
        inner, outer = radius[starts], np.maximum.reduceat(radius, starts)
        longest = np.maximum.reduceat((vectors**2).sum(axis=1), starts)

        def search(query: np.ndarray):
            d = np.sqrt(((query - pivot) ** 2).sum())
            gap = np.maximum(0, np.maximum(inner - d, d - outer))
            bound = ((query**2).sum() + longest) * (1 + SLACK) / 2 - gap**2 * (1 - SLACK) / 2 + SLACK
            found, scores, least = np.empty(0, np.int64), np.empty(0), -np.inf
            # Rings by distance from the query's own ring; none beyond the last useful one is read.
            for ring in np.argsort(gap, kind="stable"):
                if bound[ring] < least:
                    if (query**2).sum() + longest.max() - gap[ring] ** 2 * (1 - SLACK) < 2 * least:
                        break
                    continue
                part = slice(starts[ring], starts[ring] + RING)
                found, scores = best(
                    np.concatenate([found, ids[part]]), np.concatenate([scores, vectors[part] @ query]), k
                )
                if len(found) == k:
                    least = scores[-1]
            return found, scores

        return search

    return prepare


@each_length
def exact_neighbours(table: DataFrame, is_query: Column, k: int = 10, value=quantized) -> DataFrame:
    """The ``k`` rows with the largest inner product for every query row.

    ``table`` needs ``vec_id, embedding``; other columns are ignored.
    Queries are the rows for which ``is_query``, an expression over
    ``vec_id``, holds; candidates are all rows but the query's own.
    Components pass through ``value`` first, by default to whole numbers,
    which makes scores exact.  Returns ``query_id, rank, vec_id, score``;
    ties go to the smaller id.  For vectors that take no part see
    :func:`metricloom.llm.vectors.clean_vectors`.
    """
    vectors = stored(clean_vectors(table, value), "vectors")
    distinct = stored(distinct_vectors(vectors, k), "distinct-vectors")
    sample = drawn_vectors(distinct, SAMPLE)
    pivots = sample[:PIVOTS]

    def place(batches):
        for batch in filter(len, batches):
            v = matrix(batch.column(1))
            d = np.sqrt(np.maximum(0, (v**2).sum(axis=1)[:, None] + (pivots**2).sum(axis=1) - 2 * v @ pivots.T))
            nearest = d.argmin(axis=1)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    batch.column(1),
                    pa.array(nearest.astype(np.int64)),
                    pa.array(d[np.arange(len(v)), nearest]),
                    pa.array((v**2).sum(axis=1)),
                ],
                ["id", "v", "pivot", "radius", "norm"],
            )

    index = stored(
        distinct.select("rep", "v").mapInArrow(place, "id long, v array<double>, pivot long, radius double, norm double"),
        "pivot-index",
    )
    rings = index.groupBy("pivot").agg(
        F.count("*").alias("n"), F.min("radius").alias("lo"), F.max("radius").alias("hi"), F.max("norm").alias("norm")
    ).collect()
    parts = {r["pivot"]: -(-r["n"] // SHARD_ROWS) for r in rings}
    n_parts = F.element_at(F.create_map(*[F.lit(x) for item in parts.items() for x in item]), F.col("pivot")) if parts else F.lit(1)
    width = max(parts.values(), default=1)
    shards = index.select((F.col("pivot") * width + F.pmod(F.xxhash64("id"), n_parts)).alias("shard"), "id", "v")

    query_rows = vectors.where(is_query)
    query_vectors = query_rows.groupBy("v").agg(F.min("vec_id").alias("id"))

    def route(batches):
        for batch in filter(len, batches):
            v = matrix(batch.column(1))
            best_known = np.sort(v @ sample.T, axis=1)[:, -(k + 1)] if len(sample) > k else np.full(len(v), -np.inf)
            wanted = []
            for vector, least in zip(v, best_known):
                norm, to = (vector**2).sum(), []
                for r in rings:
                    d = np.sqrt(((vector - pivots[r["pivot"]]) ** 2).sum())
                    gap = max(0.0, r["lo"] - d, d - r["hi"])
                    if (norm + r["norm"]) * (1 + SLACK) - gap**2 * (1 - SLACK) + SLACK >= 2 * least:
                        to += range(r["pivot"] * width, r["pivot"] * width + parts[r["pivot"]])
                wanted.append(to)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(wanted, pa.list_(pa.int64()))], ["id", "v", "shards"])

    routed = query_vectors.select("id", "v").mapInArrow(route, "id long, v array<double>, shards array<long>")
    routed = routed.select(F.explode("shards").alias("shard"), "id", "v")
    hits = scan_shards(shards, routed, _ring_search(pivots, k + 1))
    members = query_rows.join(query_vectors, "v").select("vec_id", F.col("id").alias("query"))
    return rank_neighbours(hits, distinct, members, k)
