"""Approximate nearest neighbours by inner product with balanced posting lists.

Centroids are fitted to a bounded sample; every vector is indexed.  A vector
near a border between clusters is put into the lists of all clusters that are
almost as near as the nearest one, so a query needs fewer lists.  Lists that
grow beyond a bounded size are split into parts of even size.  A query walks a
neighbour graph of the centroids, held in memory, and reads the lists whose
centroid is within a ratio of the nearest one's distance.

Largest inner product becomes smallest distance by one extra component that
gives all indexed vectors the same length, and by scaling queries to it.
"""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metricloom.llm.storage import stored
from metricloom.llm.vectors import SHARD_ROWS, best, clean_vectors, distinct_vectors, drawn_vectors, each_length, matrix, rank_neighbours, scan_shards

SAMPLE = 20_000  # vectors the centroids are fitted to
MAX_LISTS = 2_000
BORDER = 1.01  # a vector joins clusters up to this multiple of its nearest distance
COPIES = 4  # lists that may hold one vector
RATIO = 1.18  # a query reads lists up to this multiple of its nearest distance
LINKS = 16  # neighbours of a centroid in the graph
BEAM = 64  # centroids a graph search keeps open at least


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(0, (a**2).sum(axis=1)[:, None] + (b**2).sum(axis=1) - 2 * a @ b.T))


def fit_centroids(sample: np.ndarray, n: int, rounds: int = 8) -> np.ndarray:
    """K-means centroids; an empty cluster keeps its last centroid."""
    centroids = sample[:: max(1, len(sample) // n)][:n].copy()
    for _ in range(rounds):
        nearest = np.concatenate([_distances(p, centroids).argmin(axis=1) for p in np.array_split(sample, 1 + len(sample) // 4096)])
        sums, counts = np.zeros_like(centroids), np.bincount(nearest, minlength=len(centroids))
        np.add.at(sums, nearest, sample)
        centroids[counts > 0] = sums[counts > 0] / counts[counts > 0, None]
    return centroids


class CentroidGraph:
    """Centroids linked to their nearest ones and, for reach, to a few far ones."""

    def __init__(self, centroids: np.ndarray):
        self.centroids = centroids
        n = len(centroids)
        near = np.argsort(_distances(centroids, centroids), axis=1)[:, 1 : LINKS + 1]
        far = np.random.default_rng(3).integers(0, max(1, n), (n, 4))
        self.links = np.concatenate([near, far], axis=1)

    def search(self, query: np.ndarray, ratio: float) -> list[int]:
        """Centroids within ``ratio`` of the nearest distance, found by best-first search."""
        distance = lambda at: np.sqrt(((self.centroids[at] - query) ** 2).sum(axis=1))
        seen = {0}
        d = float(distance([0])[0])
        open_, found = [(d, 0)], [(d, 0)]
        nearest, kept = d, [-d]  # kept: the BEAM nearest distances so far, largest first
        while open_:
            d, at = heapq.heappop(open_)
            if d > nearest * ratio and len(kept) >= BEAM and d > -kept[0]:
                break
            new = [i for i in dict.fromkeys(self.links[at].tolist()) if i not in seen]
            if not new:
                continue
            seen.update(new)
            for x, i in zip(distance(new).tolist(), new):
                nearest = min(nearest, x)
                heapq.heappush(open_, (x, i))
                found.append((x, i))
                heapq.heappush(kept, -x)
                if len(kept) > BEAM:
                    heapq.heappop(kept)
        return [i for x, i in found if x <= nearest * ratio]


def _list_search(k: int):
    def prepare(ids: np.ndarray, vectors: np.ndarray):
        return lambda query: best(ids, (vectors * query).sum(axis=1), k)

    return prepare


@each_length
def near_neighbours(table: DataFrame, is_query: Column, k: int = 20, ratio: float = RATIO) -> DataFrame:
    """About the ``k`` rows with the largest inner product for every query row.

    ``table`` needs ``vec_id, embedding``; other columns are ignored.
    Queries are the rows for which ``is_query``, an expression over
    ``vec_id``, holds; candidates are all rows but the query's own.  Returns
    ``query_id, rank, vec_id, score`` with exact scores; ties go to the
    smaller id.  A larger ``ratio`` reads more lists and misses fewer
    neighbours.  Vectors of zeros take no part; for others that do not, see
    :func:`metricloom.llm.vectors.clean_vectors`.
    """
    vectors = stored(clean_vectors(table).where(F.exists("v", lambda x: x != 0)), "vectors")
    distinct = stored(distinct_vectors(vectors, k), "distinct-vectors")
    squares = F.aggregate("v", F.lit(0.0), lambda a, x: a + x * x)
    n, longest = distinct.agg(F.count("*"), F.max(squares)).first()
    longest = longest or 1.0

    def lengthened(v: np.ndarray) -> np.ndarray:
        return np.column_stack([v, np.sqrt(np.maximum(0, longest - (v**2).sum(axis=1)))])

    points = lengthened(drawn_vectors(distinct, SAMPLE))
    n_lists = min(MAX_LISTS, max(1, len(points) // 8), 1 + int(n**0.5))
    graph = CentroidGraph(fit_centroids(points, n_lists) if len(points) else points)

    def assign(batches):
        for batch in filter(len, batches):
            v = matrix(batch.column(1))
            d = _distances(lengthened(v), graph.centroids)
            order = np.argsort(d, axis=1)[:, :COPIES]
            lists = [[int(c) for c in o if row[c] <= BORDER * row[o[0]]] for o, row in zip(order, d)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(lists, pa.list_(pa.int64()))], ["id", "v", "lists"])

    def route(batches):
        for batch in filter(len, batches):
            v = matrix(batch.column(1))
            scaled = v * np.sqrt(longest / (v**2).sum(axis=1, keepdims=True))
            lists = [graph.search(np.append(q, 0.0), ratio) for q in scaled]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(lists, pa.list_(pa.int64()))], ["id", "v", "lists"])

    schema = "id long, v array<double>, lists array<long>"
    index = stored(distinct.select("rep", "v").mapInArrow(assign, schema).select(F.explode("lists").alias("list"), "id", "v"), "posting-lists")
    parts = stored(index.groupBy("list").agg(F.ceil(F.count("*") / SHARD_ROWS).alias("parts")), "list-sizes")
    part = F.xxhash64("list", F.pmod(F.xxhash64("id"), F.col("parts"))).alias("shard")
    shards = index.join(F.broadcast(parts), "list").select(part, "id", "v")

    query_rows = vectors.where(is_query)
    query_vectors = query_rows.groupBy("v").agg(F.min("vec_id").alias("id"))
    routed = (
        query_vectors.select("id", "v").mapInArrow(route, schema).select(F.explode("lists").alias("list"), "id", "v")
        .join(F.broadcast(parts), "list")
        .withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
        .select(F.xxhash64("list", "part").alias("shard"), "id", "v")
    )
    hits = scan_shards(shards, routed, _list_search(k + 1))
    members = query_rows.join(query_vectors, "v").select("vec_id", F.col("id").alias("query"))
    return rank_neighbours(hits, distinct, members, k)
