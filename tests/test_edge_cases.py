"""Hand-written rows for cases that the test tables hardly hold."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from pyspark.sql import functions as F

from metricloom.functions.text import tokens
from metricloom.functions.tiers import register_tier_function, with_tier
from metricloom.jobs import knowledge, semantic
from metricloom.operators import embed, kb, search
from metricloom.operators.checks import reconcile
from metricloom.operators.skew import salted_join
from metricloom.operators.tables import upsert
from metricloom.sources.catalog import read_table


def test_tokens_use_simple_case_mapping(spark):
    df = spark.createDataFrame([("İstanbul ΟΔΟΣ 12",), (None,)], "t string")
    assert [r[0] for r in df.select(tokens("t")).collect()] == [["istanbul", "οδοσ", "12"], []]


def test_id_with_line_feed_names_no_customer(spark):
    customers = spark.createDataFrame([(1, 9500.0), (2, 10.0)], "c_custkey long, c_acctbal double")
    asked = spark.createDataFrame([("1",), ("1\n",), (" 02 ",), ("9",), ("abc",), (None,)], "customer_id string")
    got = {r.customer_id: (r.tier, r.id_error) for r in with_tier(asked, customers).collect()}
    assert got == {
        "1": ("Enterprise", False),
        "1\n": (None, True),
        " 02 ": ("Starter", False),
        "9": (None, False),
        "abc": (None, True),
        None: (None, False),
    }


def test_tier_function_in_sql(spark):
    spark.createDataFrame([(1, 9500.0), (2, 10.0)], "c_custkey long, c_acctbal double").createOrReplaceTempView("tier_customers")
    register_tier_function(spark, "tier_customers", "tier_for_test")
    row = spark.sql("SELECT tier_for_test('1'), tier_for_test('2'), tier_for_test('7'), tier_for_test(NULL)").first()
    assert list(row) == ["Enterprise", "Starter", None, None]
    with pytest.raises(Exception, match="customer id is not a number: abc"):
        spark.sql("SELECT tier_for_test(id) FROM VALUES ('1'), ('abc') AS t(id)").collect()


def test_salted_join_equals_plain_join(spark):
    big = spark.createDataFrame([(1, i) for i in range(50)] + [(None, i) for i in range(30)] + [(2, 0), (9, 0)], "k int, n int")
    small = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c")], "id int, name string")
    for how in ("left", "inner"):
        want = big.join(small, F.col("k") == F.col("id"), how)
        got = salted_join(big, small, "k", "id", how, rows_per_task=7)
        assert sorted(map(str, got.collect())) == sorted(map(str, want.collect()))


def test_reconcile_counts_repeated_rows(spark):
    approved = spark.createDataFrame([("a", 1), ("a", 1), ("b", None), ("c", 3)], "k string, v int")
    answer = spark.createDataFrame([("a", 1), ("b", None), ("d", 4), ("d", 4)], "k string, v int")
    assert tuple(reconcile("q", answer, approved).first()) == ("q", 4, 2, 2)


def test_rejected_batch_keeps_its_rows_and_reasons(spark):
    changes = spark.createDataFrame(
        [(1, 1, "a", "T", "text", "c"), (2, 1, "b", None, "text", "c"), (2, 1, "b", None, "text", "c"), (3, 2, "a", "U", "new", "c")],
        "change_id long, batch_id long, doc_id string, title string, content string, category string",
    )
    latest, rejected = kb.valid_batches_latest(changes)
    assert [tuple(r) for r in latest.collect()] == [("a", "U", "new", "c")]
    assert {(r.change_id, r.content, tuple(r.reasons)) for r in rejected.collect()} == {(1, "text", ()), (2, "text", ("null_title",))}
    assert rejected.count() == 2


def test_stored_tables_must_have_their_columns(spark, tmp_path):
    spark.createDataFrame([(1,)], "l_orderkey long").write.parquet(f"{tmp_path}/line_items.parquet")
    with pytest.raises(ValueError, match="l_linenumber"):
        read_table(spark, str(tmp_path), "line_items")
    stored = spark.createDataFrame([("a", "T", "text", "c", "me")], "doc_id string, title string, content string, category string, author string")
    stored.write.parquet(f"{tmp_path}/kb_articles.parquet")
    with pytest.raises(ValueError, match="author"):
        knowledge.kb_schema_evolve(spark, str(tmp_path))


def _letters(texts):
    """A made-up embedding model: counts of three letters."""
    return [[t.count(c) for c in "abc"] for t in texts]


def test_nearest_with_a_given_model_over_several_blocks(spark, monkeypatch):
    monkeypatch.setattr(embed, "BLOCK_ROWS", 2)
    model = embed.PandasEmbedder(lambda: _letters, 3)
    docs = spark.createDataFrame(
        [("d1", "aa", "x"), ("d2", "a", "y"), ("d3", "ab", "x"), ("d4", "c", "x"), ("d5", "???", "x"), ("d6", None, "x")],
        "doc_id string, content string, category string",
    )
    asked = spark.createDataFrame([("q1", "a", None), ("q2", "a", "x"), ("q3", "!", None)], "_qkey string, t string, _qcat string")
    found = embed.nearest(model.embed(asked, "t", "_qvec", "_qkey"), model.embed(docs, "content"), 2)
    got = sorted((r["_qkey"], r["rank"], r["doc_id"]) for r in found.collect())
    assert got == [("q1", 1, "d1"), ("q1", 2, "d2"), ("q2", 1, "d1"), ("q2", 2, "d3")]


SCHEMA = "k string, v string, at timestamp_ntz"


def test_upsert_stamps_the_given_time_in_any_time_zone(spark):
    now, before = dt.datetime(2024, 10, 1), spark.conf.get("spark.sql.session.timeZone")
    target = spark.createDataFrame([("a", "old", None), ("b", "kept", None)], SCHEMA)
    source = spark.createDataFrame([("a", "new"), ("c", "added")], "k string, v string")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = sorted(map(tuple, upsert(target, source, ["k"], ["v"], "at", now).collect()))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert got == [("a", "new", now), ("b", "kept", None), ("c", "added", now)]


def test_upsert_refuses_repeated_source_keys(spark):
    target = spark.createDataFrame([("a", "old", None)], SCHEMA)
    source = spark.createDataFrame([("a", "x"), ("a", "y")], "k string, v string")
    with pytest.raises(Exception, match="source rows share a key"):
        upsert(target, source, ["k"], ["v"]).collect()


def test_few_documents_are_scored_exactly(spark, monkeypatch):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(400, 32)).astype(np.float32).tolist() + [[1.0] * 32] * 200  # many are the same
    docs = spark.createDataFrame([(f"d{i:03}", v, "x" if i % 2 else "y") for i, v in enumerate(vectors)], "doc_id string, embedding array<float>, category string")
    asked = [("q1", None, vectors[3]), ("q2", "x", [1.0] * 32), ("q3", "none", vectors[5])]
    questions = spark.createDataFrame(asked, "_qkey string, _qcat string, _qvec array<float>")
    monkeypatch.setattr(embed, "BLOCK_ROWS", 150)
    scored, top = [], embed.top_n_per_group
    monkeypatch.setattr(embed, "top_n_per_group", lambda df, *args: scored.append(df.count()) or top(df, *args))
    got = {(r._qkey, r["rank"]): r.doc_id for r in embed.nearest(questions, docs, 3).collect()}
    unit = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    best = sorted(range(600), key=lambda i: (-round(float(unit[i] @ unit[3]), 6), i))[:3]
    assert [got["q1", r] for r in (1, 2, 3)] == [f"d{i:03}" for i in best]
    assert [got["q2", r] for r in (1, 2, 3)] == ["d401", "d403", "d405"]
    assert len(got) == 6 and scored[0] < 60


def test_context_comes_from_the_row_itself(spark, tmp_path):
    # Documents made up for the test.
    docs = [
        ("a", "Asia", "targets for revenue in asia"),
        ("e", "Europe", "targets for revenue in europe"),
        ("d", "Discounts", "who signs a discount"),
        ("p", "Parking", "where to park"),
    ]
    table = spark.createDataFrame([(d, t, c, "x", None) for d, t, c in docs], "doc_id string, title string, content string, category string, last_updated timestamp_ntz")
    index = search.KeywordIndex.build(table, f"{tmp_path}/index")
    figures = spark.createDataFrame([("ASIA", 5, 0), ("EUROPE", 7, 0), ("AFRICA", None, 3), (None, 0, None)], "region string, revenue int, discount int")
    got = {r.region: r.title for r in semantic.with_context(figures, index, 1).collect()}
    assert got == {"ASIA": "Asia", "EUROPE": "Europe", "AFRICA": "Discounts", None: None}
