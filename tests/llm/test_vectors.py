"""Whitening, hard negatives and vector searches against brute force.

All vectors are made up for the tests.
"""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from metricloom.llm import exact_search, hard_negatives, posting_lists, whitening

ROWS = "vec_id long, embedding array<double>, label int"


def table(spark, vectors, labels=None):
    rows = [(i, v if v is None else [None if x is None else float(x) for x in v], labels[i] if labels else 0) for i, v in enumerate(vectors)]
    return spark.createDataFrame(rows, ROWS).withColumn("v", F.lit("mine")).withColumn("rank", F.lit("mine"))


# -- whitening ---------------------------------------------------------------


@pytest.mark.parametrize("values", [[5, 3, 3, 3, 1, 0], [1, 1, 1], [7], [0, 0], [9, 9 - 1e-9, 2], [4, -4, 1, -1]])
def test_eigenpairs_come_in_order_also_when_equal(values):
    rng = np.random.default_rng(1)
    axes = np.linalg.qr(rng.normal(size=(len(values),) * 2))[0]
    a = axes @ np.diag(values).astype(float) @ axes.T
    a = (a + a.T) / 2
    got, vectors = whitening.leading_eigenpairs(a, len(values))
    assert np.allclose(got, sorted(values, reverse=True), atol=1e-12)
    assert np.allclose(vectors.T @ vectors, np.eye(len(values)), atol=1e-12)
    assert np.allclose(a @ vectors, vectors * got, atol=1e-11)


def test_counts_match_the_eigenvalues():
    a = np.random.default_rng(2).normal(size=(30, 30))
    a = a + a.T
    form, values = whitening.tridiagonal(a), np.linalg.eigvalsh(a)
    for shift in np.linspace(-12, 12, 49):
        assert whitening.count_above(*form, shift) == (values > shift).sum()


def test_whitened_components_have_unit_covariance(spark):
    rng = np.random.default_rng(3)
    vectors = (rng.normal(size=(300, 6)) @ rng.normal(size=(6, 6))).tolist()
    odd = [None, [], [None] + [1.0] * 5, [float("nan")] * 6, [float("inf")] * 6]
    rows = whitening.whole_numbers(table(spark, vectors + odd + vectors[:1] * 50), 64, 1_000_000)
    model = whitening.fit(rows.select("v").distinct(), 4)
    whole = np.floor(64 * np.array(vectors)).astype(np.int64) + 1_000_000
    assert (model.n, model.sums) == (300, whole.sum(axis=0).tolist())
    values = np.linalg.eigvalsh(np.cov(whole.T, bias=True))[::-1]
    assert np.allclose(model.explained, values[:4] / values.sum(), rtol=1e-10)
    assert model.identity_error < 1e-9
    got = {r.vec_id: r.whitened for r in whitening.whiten(rows, model).collect()}
    assert len(got) == 350 and set(range(300, 305)).isdisjoint(got)
    assert np.allclose(np.cov(np.array([got[i] for i in range(300)]).T, bias=True), np.eye(4), atol=1e-9)
    assert got[305] == got[0]


def test_whitening_without_variance_or_rows(spark):
    same = whitening.whole_numbers(table(spark, [[1, 2]] * 3), 64, 0)
    model = whitening.fit(same.select("v").distinct())
    assert (model.n, model.explained) == (1, [])
    assert [r.whitened for r in whitening.whiten(same, model).collect()] == [[]] * 3
    assert whitening.whiten(same.limit(0), whitening.fit(same.limit(0))).collect() == []


# -- hard negatives ----------------------------------------------------------


def mined_by_hand(vectors, labels, anchors, window=(30, 90)):
    v, out = np.array(vectors), []
    for a in anchors:
        scores = v @ v[a]
        order = sorted(range(len(v)), key=lambda i: (-scores[i], i))
        for p in [i for i in order if labels[i] == labels[a] and i != a][:5]:
            inside = lambda i: window[0] * scores[p] <= 100 * scores[i] <= window[1] * scores[p]
            found = [i for i in order if labels[i] != labels[a] and inside(i)][:10]
            out += [(a, p, r + 1, i, scores[p], scores[i]) for r, i in enumerate(found)]
    return sorted(out)


@pytest.mark.parametrize("spread", [0, 3, 40])
def test_hard_negatives_match_brute_force(spark, monkeypatch, spread):
    monkeypatch.setattr(hard_negatives, "LEAST_ROWS", 100)  # several blocks
    rng = np.random.default_rng(spread)
    centres = rng.integers(-40, 40, (6, 20))
    vectors = (centres[rng.integers(0, 6, 700)] + rng.integers(-spread, spread + 1, (700, 20))).tolist()
    labels = rng.integers(0, 4, 700).tolist()
    got = hard_negatives.hard_negatives(table(spark, vectors, labels), F.col("vec_id") % 50 == 0).collect()
    assert sorted(map(tuple, got)) == mined_by_hand(vectors, labels, range(0, 700, 50))


def test_hard_negatives_of_odd_rows(spark):
    vectors = [[10, 0], [10, 0], [8, 1], [5, 5], None, [None, 1], [9, 0], [-3, 0]]
    labels = [1, 1, 2, 2, 1, 1, None, 1]
    rows = table(spark, vectors, labels)
    rows = rows.unionByName(rows.where("vec_id in (0, 2)"))  # repeated rows count once
    got = hard_negatives.hard_negatives(rows, F.col("vec_id") == 0).orderBy("rank").collect()
    assert [tuple(r) for r in got] == [(0, 1, 1, 2, 100.0, 80.0), (0, 1, 2, 3, 100.0, 50.0)]
    assert hard_negatives.hard_negatives(rows.limit(0), F.col("vec_id") == 0).collect() == []


def test_a_threshold_search_finds_all_that_reach_it():
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(500, 21)) * np.geomspace(1, 0.01, 21)
    query = rng.normal(size=21)
    scores = vectors @ query
    for floor in (0.0, 1.0):
        index = hard_negatives.ThresholdIndex(vectors, floor, np.linalg.norm(query))
        assert floor == 0.0 or sum(index.entries) < 3 * 500  # some dimensions are left out
        for least in (-np.inf, -1.0, 1.0, 2.5, 100.0):
            if least >= floor or floor == 0.0:
                found, got = index.at_least(query, least)
                assert sorted(found) == np.flatnonzero(scores >= least).tolist()
                assert np.allclose(got, scores[found])


# -- searches ----------------------------------------------------------------


@pytest.mark.parametrize("search", [exact_search.exact_neighbours, posting_lists.near_neighbours])
def test_a_repeated_query_row_is_one_query(spark, search):
    vectors = np.random.default_rng(6).integers(-9, 9, (60, 4)).astype(float)
    rows = table(spark, vectors.tolist())
    rows = rows.unionByName(rows.where("vec_id in (0, 7)"))
    got = search(rows, F.col("vec_id") == 0, 8, **({"value": lambda x: x} if search is exact_search.exact_neighbours else {"ratio": 9.0}))
    scores = vectors @ vectors[0]
    best = sorted(range(1, 60), key=lambda i: (-scores[i], i))[:8]
    assert [(r.vec_id, r.score) for r in got.orderBy("rank").collect()] == [(i, scores[i]) for i in best]


@pytest.mark.parametrize("search", [exact_search.exact_neighbours, posting_lists.near_neighbours])
def test_vectors_are_compared_with_those_of_their_length(spark, search):
    rows = table(spark, [[1, 2], [3, 1, 2], [2, 2], [1, 1, 1], None])
    got = search(rows, F.col("vec_id") < 2, 5).collect()
    assert sorted((r.query_id, r.vec_id) for r in got) == [(0, 2), (1, 3)]


def test_whitening_refuses_vectors_of_different_lengths(spark):
    with pytest.raises(ValueError, match="different lengths"):
        whitening.whole_numbers(table(spark, [[1, 2], [1, 2, 3]]), 64, 0)
