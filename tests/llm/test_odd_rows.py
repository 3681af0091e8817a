"""Every corpus operator on NULLs in any column, repeated rows, long texts, clashing names and empty tables.

All texts, addresses and numbers in this file are made up for the tests.
"""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from metricloom.llm import (
    exact_search,
    jaccard,
    licenses,
    mixing,
    pii,
    posting_lists,
    sentence_spans,
    sentencepiece_bpe,
    toxicity,
    url_filter,
)

INNER_NAMES = ("_other", "same", "sign", "size", "class_id", "copies", "places", "toxic", "spans", "k", "d", "block")


def passage(seed: int, sentences: int = 12) -> str:
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(5))
    return " ".join(" ".join(word() for _ in range(8)) + "." for _ in range(sentences))


@pytest.fixture(scope="module")
def docs(spark):
    long_text = passage(1, 4_000) + " mail ab@example.com " + "x" * 200_000
    rows = [
        (1, passage(2), "a"),
        (1, passage(2), "a"),  # a repeated row
        (2, passage(2), None),
        (None, passage(2), "a"),  # copies without an id
        (None, passage(3), "b"),
        (None, passage(3), "b"),
        (3, None, "a"),
        (4, "", "b"),
        (5, long_text, "b"),
        (None, None, None),
    ]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string")
    for name in INNER_NAMES:
        table = table.withColumn(name, F.lit("mine"))
    return table


OPERATORS = {
    "pieces": lambda d: sentencepiece_bpe.encode_documents(d, sentencepiece_bpe.model_bytes()),
    "mix": mixing.mix,
    "personal data": lambda d: pii.find(d, pii.fit(d)),
    "redacted": lambda d: pii.redact(d, pii.fit(d)),
    "toxicity": lambda d: toxicity.score_documents(d, toxicity.fit(d, d.select("doc_id", F.lit(1).alias("toxic")))),
    "not toxic": lambda d: toxicity.drop_toxic(d, toxicity.fit(d, d.select("doc_id", F.lit(None).alias("toxic")))),
    "licences": lambda d: licenses.scan_documents(d, licenses.fit(d)),
    "passages": sentence_spans.remove_repeated_passages,
    "near duplicates": jaccard.near_duplicates,
}


@pytest.mark.parametrize("name", OPERATORS)
def test_one_row_per_document(docs, name):
    got = OPERATORS[name](docs)
    ids = lambda df: sorted((r[0] for r in df.select("doc_id").collect()), key=str)
    assert ids(got) == ids(docs)
    assert OPERATORS[name](docs.limit(0)).collect() == []


def test_one_row_of_each_class_stays(docs):
    got = jaccard.near_duplicates(docs).collect()
    assert sorted((r.class_id, r.n_copies) for r in got if r.n_copies)[:4] == [(1, 3)] * 4
    assert len({r.class_id for r in got if r.n_copies == 1}) == 1  # both without id
    kept = jaccard.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id for r in kept.collect()), key=str) == [1, 3, 4, 5, None, None]


def test_texts_that_share_an_id_are_judged_apart(spark):
    rows = [(1, passage(2)), (5, passage(2)), (5, passage(3)), (5, passage(3) + " end."), (5, None), (5, None)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    kept = [(r.doc_id, (r.text or "")[:20]) for r in jaccard.keep_one_of_each(table).collect()]
    assert sorted(kept) == sorted([(1, passage(2)[:20]), (5, passage(3)[:20]), (5, ""), (5, "")])


def test_unrelated_texts_with_one_id_both_stay(spark):
    near = passage(6, 40)
    rows = [(5, passage(2)), (5, passage(3)), (5, passage(4)), (8, passage(4)), (5, near), (9, near + " end."), (9, "Other.")]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    got = jaccard.near_duplicates(table).collect()
    assert len({r.class_id for r in got}) == 5 and sum(r.n_links for r in got) == 2
    kept = [r.text for r in jaccard.keep_one_of_each(table).collect()]
    assert len(kept) == 5 and {passage(2), passage(3), passage(4), "Other."} < set(kept)


def test_repeated_passages_of_odd_documents(spark, docs):
    got = sentence_spans.remove_repeated_passages(docs).collect()
    assert {r.text for r in got if r.doc_id == 1} == {passage(2)}
    assert [r.text for r in got if r.doc_id == 2] == [""]
    assert sorted(r.text for r in got if r.doc_id is None and r.text is not None) == ["", passage(3), passage(3)]
    shared = [(1, passage(2)), (7, passage(4) + " " + passage(2)), (7, "Short."), (7, passage(5))]
    table = spark.createDataFrame(shared, "doc_id long, text string")
    left = [r.text.strip() for r in sentence_spans.remove_repeated_passages(table).collect()]
    assert sorted(left) == sorted([passage(2), passage(4), "Short.", passage(5)])


def test_mix_repeats_rows_with_all_their_columns(docs):
    mixed = mixing.repeat_documents(docs)
    assert mixed.columns == docs.columns
    assert {r._other for r in mixed.collect()} == {"mine"}


def test_pages_without_id_or_url_are_judged(spark):
    pages = spark.createDataFrame([(None, "http://a.net/", "x"), (1, None, "x")], "page_id long, url string, rule string")
    got = {(r.page_id, r.rule, r.verdict) for r in url_filter.judge_urls(pages, {"net/": "block"}).collect()}
    assert got == {(None, "net/", "block"), (1, None, "allow")}
    assert url_filter.judge_urls(pages.limit(0), {"net/": "block"}).collect() == []


def test_hosts_of_many_labels_are_judged_by_their_end(spark):
    hosts = ["a." * 50_000 + "x.net", "a." * 50_000 + "net.org", "net", ".net", "x.net."]
    pages = spark.createDataFrame([(i, f"http://{h}/") for i, h in enumerate(hosts)], "page_id long, url string")
    got = {r.page_id: r.rule for r in url_filter.judge_urls(pages, {"net/": "block", "x.net/": "allow"}).collect()}
    assert got == {0: "x.net/", 1: None, 2: "net/", 3: "net/", 4: None}


@pytest.mark.parametrize("search", [exact_search.exact_neighbours, posting_lists.near_neighbours])
def test_vectors_without_id_take_no_part(spark, search):
    rows = [(0, [1.0, 0.0]), (1, [1.0, 0.0]), (2, [0.5, 0.5]), (None, [9.0, 9.0]), (None, [1.0, 0.0]), (3, None)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>").withColumn("rank", F.lit("mine"))
    got = search(table, F.col("vec_id") % 20 == 0, 5).orderBy("rank").collect()
    assert [(r.query_id, r["rank"], r.vec_id) for r in got] == [(0, 1, 1), (0, 2, 2)]
    assert search(table.limit(0), F.col("vec_id") % 20 == 0, 5).collect() == []
