"""Hard negatives for contrastive training, mined by threshold joins.

A hard negative of an anchor and one of its positives is a row of another label
that is almost, but not quite, as close to the anchor as the positive: its score
lies within a window below the positive's score.

Rows are dealt into blocks, and every block gets an index over its dimensions.
By Cauchy and Schwarz, what the last dimensions add to a score is at most the
product of the two vectors' norms over them.  Dimensions for which this bound
lies below the lowest score of interest are left out of a row's index entries.
A search with a score threshold adds up partial scores, dimension by dimension,
and drops rows that can no longer reach it by their remaining norms.  It starts
with a high threshold and lowers it until every window is full.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from metricloom.llm.storage import stored
from metricloom.llm.vectors import SHARD_ROWS, best, each_length, finite_vectors, scan_shards

STEP = 8  # dimensions whose scores are added at once
LEAST_ROWS = 2_000  # of a block, unless there are fewer
SLACK = 1e-9  # relative allowance for rounding in the bounds


class ThresholdIndex:
    """Vectors of one block, indexed for searches with scores of at least ``floor``.

    ``longest`` is the greatest norm of a query that will be searched.  With
    the defaults no dimension is left out.
    """

    def __init__(self, vectors: np.ndarray, floor: float = 0.0, longest: float = 0.0):
        self.dims = np.argsort(-(vectors**2).sum(axis=0), kind="stable")  # heavy ones first
        v = vectors[:, self.dims]
        self.starts = range(0, v.shape[1], STEP)
        rest = np.column_stack([np.sqrt((v[:, s:] ** 2).sum(axis=1)) for s in [*self.starts, v.shape[1]]])
        needed = (rest[:, :-1] * longest * (1 + SLACK) >= floor).sum(axis=1)
        self.rows = np.argsort(-needed, kind="stable")
        self.vectors, self.rest = v[self.rows], rest[self.rows] * (1 + SLACK)
        # The entries for a step are the leading rows; all others leave its dimensions out.
        self.entries = [int((needed > s).sum()) for s in range(len(self.starts))]

    def at_least(self, query: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
        """Places and scores of all vectors that score ``least`` or more."""
        q = query[self.dims]
        left = [np.sqrt((q[s:] ** 2).sum()) for s in [*self.starts, len(q)]]
        partial, reach, alive = np.zeros(len(self.rows)), self.rest[:, 0] * left[0], None
        enough = least - SLACK * abs(least) if np.isfinite(least) else least
        for s, start in enumerate(self.starts):
            part = slice(start, start + STEP)
            at = slice(self.entries[s]) if alive is None else alive
            partial[at] += self.vectors[at, part] @ q[part]
            reach[at] = partial[at] + self.rest[at, s + 1] * left[s + 1]
            if alive is not None:
                alive = alive[reach[alive] >= enough]
            elif (reach >= enough).sum() * 4 < self.entries[s]:
                # Few are left: they go on alone, completed by dimensions that the index leaves out.
                alive = np.flatnonzero(reach >= enough)
                partial[alive] = self.vectors[alive, : start + STEP] @ q[: start + STEP]
        alive = np.flatnonzero(reach >= enough) if alive is None else alive
        scores = self.vectors[alive] @ q
        return self.rows[alive[scores >= least]], scores[scores >= least]


def _fill(index: ThresholdIndex, query: np.ndarray, first: float, last: float, full: Callable) -> tuple[np.ndarray, np.ndarray]:
    """Vectors above a threshold that falls from ``first`` until they are ``full``, or to ``last``."""
    gap = abs(first) / 32 + 1
    least = max(first - gap, last)
    while True:
        found, scores = index.at_least(query, least)
        if least == last or full(found, scores):
            return found, scores
        gap *= 2
        least = max(first - gap, last) if gap < 4 * (abs(first) + 1) else last


def _positives(k: int):
    """Searches for the ``k`` best rows of the query's label; rows and queries begin with it."""

    def prepare(ids: np.ndarray, rows: np.ndarray):
        of_label: dict[float, tuple[np.ndarray, ThresholdIndex]] = {}

        def search(query: np.ndarray):
            label, vector = query[0], query[1:]
            if label not in of_label:
                own = np.flatnonzero(rows[:, 0] == label)
                of_label[label] = ids[own], ThresholdIndex(rows[own, 1:])
            own_ids, index = of_label[label]
            if not len(own_ids):
                return own_ids, np.empty(0)
            first = np.sqrt((vector**2).sum()) * index.rest[:, 0].max()
            found, scores = _fill(index, vector, first, -np.inf, lambda found, scores: len(found) >= k)
            return best(own_ids[found], scores, k)

        return search

    return prepare


def _negatives(k: int, window: tuple[int, int], floor: float, longest: float):
    """Searches for the ``k`` best rows of other labels in the window below each positive score."""

    def prepare(ids: np.ndarray, rows: np.ndarray):
        index, labels = ThresholdIndex(rows[:, 1:], floor, longest), rows[:, 0]

        def search(query: np.ndarray):
            n = int(query[1])
            label, positive, vector = query[0], query[2 : 2 + n], query[query.shape[0] - rows.shape[1] + 1 :]

            def inside(found: np.ndarray, scores: np.ndarray) -> np.ndarray:
                between = (window[0] * positive[:, None] <= 100 * scores) & (100 * scores <= window[1] * positive[:, None])
                return between & (labels[found] != label)

            full = lambda found, scores: (inside(found, scores).sum(axis=1) >= k).all()
            low = (window[0] * positive / 100).min() * (1 - SLACK)
            found, scores = _fill(index, vector, (window[1] * positive / 100).min(), low, full)
            order = np.lexsort((ids[found], -scores))
            found, scores = found[order], scores[order]
            chosen = np.unique(np.concatenate([np.flatnonzero(row)[:k] for row in inside(found, scores)]))
            return ids[found[chosen]], scores[chosen]

        return search

    return prepare


@each_length
def hard_negatives(
    table: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 10,
    window: tuple[int, int] = (30, 90),
    value: Callable[[Column], Column] = lambda x: x,
) -> DataFrame:
    """Hard negatives of every anchor and positive: ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    ``table`` needs ``vec_id, embedding, label``; other columns are ignored.
    Anchors are the rows for which ``is_anchor``, an expression over
    ``vec_id``, holds.  Scores are inner products of the vectors, each component
    passed through ``value`` first.  An anchor's positives are the rows of its
    label with the highest scores, itself left out; its negatives are those of
    other labels whose score is from ``window[0]`` to ``window[1]`` per cent of
    the positive's.  The highest come first, ties go to the smaller id.  A
    positive score below zero has no such window, and so no negatives.

    Rows without id, label or usable vector take no part (see
    :func:`metricloom.llm.vectors.finite_vectors`).  An id names one vector: of
    rows that share one, that with the smallest label and vector counts.
    """
    usable = finite_vectors(table, "label").where("vec_id is not null and label is not null")
    rows = usable.select("vec_id", F.struct(F.col("label").cast("double").alias("label"), F.transform("v", value).alias("v")).alias("row"))
    rows = stored(rows.groupBy("vec_id").agg(F.min("row").alias("row")).select("vec_id", "row.*"), "labelled-vectors")
    n = rows.count()
    blocks = max(-(-n // SHARD_ROWS), min(64, n // LEAST_ROWS), 1)
    index = rows.select(
        F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).alias("shard"), F.col("vec_id").alias("id"), F.concat(F.array("label"), "v").alias("v")
    )
    every = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))).alias("shard")
    anchors = rows.where(is_anchor)

    asked = anchors.select(every, F.col("vec_id").alias("id"), F.concat(F.array("label"), "v").alias("v"))
    found = scan_shards(index, asked, _positives(positives + 1)).where("rep <> query")  # one may be the anchor itself
    of_anchor = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "rep"))
    best_own = stored(found.withColumn("place", of_anchor).where(F.col("place") <= positives), "positives").where("score >= 0")

    norm = F.sqrt(F.aggregate("v", F.lit(0.0), lambda a, x: a + x * x))
    longest = anchors.agg(F.max(norm)).first()[0] or 0.0
    floor = (best_own.agg(F.min("score")).first()[0] or 0.0) * window[0] / 100
    scores = best_own.groupBy("query").agg(F.collect_list("score").alias("scores"))
    padded = F.concat("scores", F.array_repeat(F.lit(0.0), F.lit(positives) - F.size("scores")))
    asked = anchors.join(scores, anchors["vec_id"] == scores["query"]).select(
        every, F.col("vec_id").alias("id"), F.concat(F.array("label", F.size("scores").cast("double")), padded, "v").alias("v")
    )
    near = scan_shards(index, asked, _negatives(negatives, window, floor, longest)).selectExpr("query", "rep negative_id", "score negative_score")
    pairs = best_own.selectExpr("query", "rep positive_id", "score positive_score").join(near, "query")
    between = f"{window[0]} * positive_score <= 100 * negative_score and 100 * negative_score <= {window[1]} * positive_score"
    rank = F.row_number().over(Window.partitionBy("query", "positive_id").orderBy(F.desc("negative_score"), "negative_id"))
    return pairs.where(between).withColumn("rank", rank).where(F.col("rank") <= negatives).select(
        F.col("query").alias("anchor_id"), "positive_id", "rank", "negative_id", "positive_score", "negative_score"
    )
