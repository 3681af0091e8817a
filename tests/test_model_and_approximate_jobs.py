"""Model queries against SQL, approximate aggregates against exact answers,
and embedding search against a brute-force scan of every document."""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pytest
import regex

from metricloom.jobs import sales, semantic
from metricloom.sources.catalog import read_table
from tests.oracle import assert_same, duck_rows


@pytest.mark.parametrize("name", ["semantic_metric_query", "top_n_by_dimension"])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_model_query_matches_sql(spark, request, folder, name):
    tables = request.getfixturevalue(folder)
    df = getattr(semantic, name)(spark, tables)
    assert_same(df, tables, getattr(semantic, name.upper() + "_SQL"), ordered=True)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_approx_unique_customers_within_error(spark, request, folder):
    tables = request.getfixturevalue(folder)
    got = {(r["order_year"], r["order_month"]): r["customer_estimate"] for r in sales.approx_unique_customers_by_month(spark, tables).collect()}
    _, exact = duck_rows(
        tables,
        "SELECT year(o_orderdate), month(o_orderdate), COUNT(DISTINCT o_custkey), COUNT(*) FROM order_headers GROUP BY 1, 2",
    )
    assert set(got) == {(y, m) for y, m, _, _ in exact}
    for y, m, n, orders in exact:
        est = got[(y, m)]
        assert est <= orders
        limit = 0.05 * n if n >= 1000 else 50
        assert abs(est - n) <= limit, (y, m, est, n)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_order_value_quantiles_rank_error(spark, request, folder):
    tables = request.getfixturevalue(folder)
    got = {r["o_orderpriority"]: r for r in sales.order_value_quantiles_by_priority(spark, tables).collect()}
    _, groups = duck_rows(
        tables,
        "SELECT o_orderpriority, list(o_totalprice ORDER BY o_totalprice) FROM order_headers "
        "WHERE o_totalprice IS NOT NULL GROUP BY 1",
    )
    assert set(got) == {g for g, _ in groups}
    for prio, values in groups:
        row, n = got[prio], len(values)
        assert row["order_count"] == n
        assert row["p50"] <= row["p90"] <= row["p99"]
        for p, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            target = math.ceil(p * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == row[col]]
            assert ranks, (prio, col, row[col])
            assert min(abs(r - target) for r in ranks) <= 0.01 * n, (prio, col, ranks, target)


# Made-up documents: repeated contents, a text without any token, mixed scripts.
DOCS = [
    ("a", "Refund policy", "Refunds within 30 days, no questions.", "billing"),
    ("b", "Refund copy", "Refunds within 30 days, no questions.", "billing"),
    ("c", "Punctuation", "?!... --", "misc"),
    ("d", "Café", "Café crème brûlée Ünïcödé 東京 42", "misc"),
    ("e", "Shipping", "Shipping takes five business days; express takes two.", "shipping"),
]


def _docs(spark):
    return spark.createDataFrame(
        [(i, t, c, cat, None) for i, t, c, cat in DOCS],
        "doc_id string, title string, content string, category string, last_updated timestamp_ntz",
    )


def _hashed(text: str, dim: int) -> list[float]:
    """Signed feature hashing of the tokens of ``text``, written out directly."""
    v = np.zeros(dim)
    for term in regex.findall(r"[\p{L}\p{N}]+", text.lower()):
        h = hashlib.md5(term.encode()).hexdigest()
        v[int(h[:8], 16) % dim] += 1.0 if int(h[8], 16) < 8 else -1.0
    n = np.linalg.norm(v)
    return list(v / n) if n > 0 else list(v)


def test_hashing_embedder_matches_direct_computation(spark):
    dim = semantic.DEFAULT_EMBEDDER.dim
    rows = {r["doc_id"]: r["embedding"] for r in semantic.embed_documents(_docs(spark)).collect()}
    assert set(rows) == {d[0] for d in DOCS}
    for doc_id, _, content, _ in DOCS:
        assert len(rows[doc_id]) == dim
        assert all(x is not None and math.isfinite(x) for x in rows[doc_id])
        assert np.allclose(rows[doc_id], _hashed(content, dim), atol=1e-6)
    assert rows["a"] == rows["b"]


def test_embeddings_do_not_depend_on_partitioning(spark):
    one = {r["doc_id"]: r["embedding"] for r in semantic.embed_documents(_docs(spark).coalesce(1)).collect()}
    many = {r["doc_id"]: r["embedding"] for r in semantic.embed_documents(_docs(spark).repartition(5)).collect()}
    assert one == many


def test_kb_embed_documents_covers_every_document(spark, sf001):
    rows = semantic.kb_embed_documents(spark, sf001).collect()
    docs = read_table(spark, sf001, "kb_articles").select("doc_id").collect()
    assert sorted(r["doc_id"] for r in rows) == sorted(d["doc_id"] for d in docs)
    assert len({len(r["embedding"]) for r in rows}) == 1


def _brute_force_search(spark, tables, k=5):
    """Every request scored against every document in plain numpy."""
    emb = semantic.DEFAULT_EMBEDDER
    docs = semantic.embed_documents(read_table(spark, tables, "kb_articles")).collect()
    reqs = emb.embed(read_table(spark, tables, "search_requests"), "query_text", "_qvec", "request_id").collect()
    dvec = np.array([d["embedding"] for d in docs], dtype=np.float64)
    dnorm = np.linalg.norm(dvec, axis=1)
    out = {}
    for r in reqs:
        if not regex.search(r"\S", r["query_text"]):
            continue
        q = np.array(r["_qvec"], dtype=np.float64)
        qn = np.linalg.norm(q)
        if qn == 0:
            continue
        q = q / qn
        cands = []
        for d, v, n in zip(docs, dvec, dnorm):
            if n == 0 or (r["category"] is not None and d["category"] != r["category"]):
                continue
            s = float(v @ q / n)
            cands.append((-round(s, 6), d["doc_id"], s))
        cands.sort()
        out[r["request_id"]] = [(doc, s) for _, doc, s in cands[:k]]
    return out


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_semantic_search_matches_brute_force(spark, request, folder):
    tables = request.getfixturevalue(folder)
    got = {}
    for r in semantic.kb_semantic_search(spark, tables).collect():
        got.setdefault(r["request_id"], []).append((r["rank"], r["doc_id"], r["score"]))
    want = {q: hits for q, hits in _brute_force_search(spark, tables).items() if hits}
    assert set(got) == set(want)
    for q, hits in got.items():
        hits.sort()
        assert [h[0] for h in hits] == list(range(1, len(hits) + 1))
        assert [h[1] for h in hits] == [d for d, _ in want[q]], q
        for (_, _, s), (_, w) in zip(hits, want[q]):
            assert math.isclose(s, w, abs_tol=1e-6)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_metrics_with_context_keeps_figures_and_ranks_hits(spark, request, folder):
    from metricloom.plans.sales import sales_model

    tables = request.getfixturevalue(folder)
    out = semantic.metrics_with_context(spark, tables).collect()
    figures = sales_model(spark, tables).query(["total_revenue", "total_discount"], ["region_name"]).collect()
    want = {r["region_name"]: (r["total_revenue"], r["total_discount"]) for r in figures}
    got: dict = {}
    for r in out:
        assert want[r["region_name"]] == (r["total_revenue"], r["total_discount"])
        got.setdefault(r["region_name"], []).append(r)
    assert set(got) == set(want)
    titles = {r["doc_id"]: r["title"] for r in read_table(spark, tables, "kb_articles").select("doc_id", "title").collect()}
    for rows in got.values():
        ranked = sorted(x["rank"] for x in rows if x["doc_id"] is not None)
        assert ranked == list(range(1, len(ranked) + 1)) and len(ranked) <= 3
        if not ranked:
            assert len(rows) == 1
        for x in rows:
            if x["doc_id"] is not None:
                assert titles[x["doc_id"]] == x["title"]
        scores = [x["score"] for x in sorted(rows, key=lambda x: x["rank"] or 0) if x["doc_id"] is not None]
        assert scores == sorted(scores, reverse=True)
