"""A refreshed index equals a new one, and tokenizes only what changed.

All documents in this file are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from metricloom.functions import text
from metricloom.jobs import index_updates, knowledge, streams
from metricloom.operators import search
from metricloom.sources.catalog import read_table
from tests.oracle import assert_same

DOCS = "doc_id string, title string, content string, category string, last_updated timestamp_ntz"
DAY = dt.datetime(2024, 1, 1)
OLD = [
    ("same", "Same", "red apples and green apples", "fruit", DAY),
    ("moved", "Moved", "yellow lemons", "fruit", DAY),
    ("named", "Old name", "blue plums", "fruit", None),
    ("edited", "Edited", "dry sand", "soil", DAY),
    ("cased", "Cased", "wet clay", "soil", DAY),
    ("gone", "Gone", "apples long gone", "fruit", DAY),
]
NEW = [
    OLD[0],
    ("moved", "Moved", "yellow lemons", "market", DAY),
    ("named", "New name", "blue plums", "fruit", DAY),
    ("edited", "Edited", "dry sand and apples", "soil", DAY),
    ("cased", "Cased", "wet Clay", "soil", DAY),
    ("added", "Added", "fresh apples", "market", DAY),
    ("empty", "Empty", "", "market", DAY),
]


def parts(index):
    rows = lambda df: sorted(map(str, df.select(sorted(df.columns)).collect()))
    return [rows(df) for df in (index.postings, index.documents, index.terms, index.corpus)]


@pytest.fixture()
def tokenized(monkeypatch):
    """Ids of the documents whose text is tokenized."""
    seen, postings = [], search.postings

    def counted(docs, *args, **options):
        seen.extend(r.doc_id for r in docs.select("doc_id").collect())
        return postings(docs, *args, **options)

    monkeypatch.setattr(search, "postings", counted)
    return seen


def test_refresh_equals_rebuild_and_tokenizes_changed_texts_only(spark, tmp_path, tokenized):
    old = search.KeywordIndex.build(spark.createDataFrame(OLD, DOCS), f"{tmp_path}/old")
    built = search.KeywordIndex.build(spark.createDataFrame(NEW, DOCS), f"{tmp_path}/built")
    tokenized.clear()
    new = old.refresh(spark.createDataFrame(NEW, DOCS), f"{tmp_path}/new")
    assert sorted(tokenized) == ["added", "cased", "edited", "empty"]
    assert parts(new) == parts(built)
    tokenized.clear()
    assert parts(new.refresh(spark.createDataFrame(NEW, DOCS), f"{tmp_path}/again")) == parts(built)
    assert tokenized == []
    with pytest.raises(ValueError, match="comes 2 times"):
        old.refresh(spark.createDataFrame(NEW + NEW[:1], DOCS), f"{tmp_path}/twice")


def test_a_search_reads_the_folders_of_its_words_and_no_text(spark, tmp_path):
    index = search.KeywordIndex.build(spark.createDataFrame(OLD, DOCS), f"{tmp_path}/index")
    asked = spark.createDataFrame([("apples",)], "term string")
    read = index.postings_of(asked)
    assert {r.doc_id for r in read.where("term = 'apples'").collect()} == {"same", "gone"}
    files = lambda df: df.select(F.input_file_name()).distinct().count()
    assert files(read) < files(index.postings)
    hits = index.bm25(spark.createDataFrame([(1, "Apples?", None)], "request_id long, query_text string, category string"))
    plan = hits._jdf.queryExecution().toString()
    assert "content#" not in plan
    assert [r.doc_id for r in hits.orderBy("rank").collect()] == ["same", "gone"]


def test_searches_share_the_stored_index_until_the_table_changes(spark, tmp_path, tokenized):
    docs = spark.createDataFrame(OLD, DOCS)
    docs.write.parquet(f"{tmp_path}/kb_articles.parquet")
    first = knowledge.saved_index(spark, str(tmp_path))
    tokenized.clear()
    assert knowledge.saved_index(spark, str(tmp_path)).base == first.base
    assert tokenized == []
    spark.createDataFrame(NEW[-2:], DOCS).write.mode("append").parquet(f"{tmp_path}/kb_articles.parquet")
    assert knowledge.saved_index(spark, str(tmp_path)).stats().document_count == len(OLD) + 2


def test_an_edited_title_changes_no_answer(spark, tmp_path):
    old = search.KeywordIndex.build(spark.createDataFrame(OLD, DOCS), f"{tmp_path}/old")
    titled = spark.createDataFrame(OLD, DOCS).withColumn("title", F.lit("new"))
    requests = spark.createDataFrame([(1, "apples", None), (2, "sand clay", "soil")], "request_id long, query_text string, category string")
    same = old.refresh(titled, f"{tmp_path}/titled")
    assert index_updates.changed_answers(old.bm25(requests), same.bm25(requests)).collect() == []
    new = old.refresh(spark.createDataFrame(NEW, DOCS), f"{tmp_path}/new")
    got = index_updates.changed_answers(old.bm25(requests), new.bm25(requests)).collect()
    assert ("gone" in {r.doc_id for r in got if r.new_rank is None}) and ("added" in {r.doc_id for r in got if r.old_rank is None})


@pytest.mark.parametrize("name", ["kb_search_index_refresh", "kb_search_saved_index", "kb_release_answer_changes"])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_job_matches_sql(spark, request, folder, name):
    tables = request.getfixturevalue(folder)
    df = getattr(index_updates, name)(spark, tables)
    assert_same(df, tables, getattr(index_updates, name.upper() + "_SQL"))


def test_documents_with_common_words_only_are_not_scored(spark, tmp_path):
    common = [(f"c{i:03}", "t", "the report of the year " + "padding " * (i % 7), "x" if i % 2 else "y", DAY) for i in range(300)]
    rare = [(f"r{i}", "t", "the zebra report " + "stripe " * i, "x", DAY) for i in range(30)]
    index = search.KeywordIndex.build(spark.createDataFrame(common + rare, DOCS), f"{tmp_path}/index")
    asked = [(1, "the zebra", None), (2, "The zebra of the report", "x"), (3, "the zebra", "y"), (4, "of the", None), (5, "the stripe", "x")]
    requests = spark.createDataFrame(asked, "request_id long, query_text string, category string")

    class Unbounded(search.KeywordIndex):
        bounds = None

    scored, scored_documents = {}, search.scored_documents

    def hits(kind):
        def counted(*args):
            found = scored_documents(*args)
            scored[kind.__name__] = found.count()
            return found

        with pytest.MonkeyPatch.context() as patch:
            patch.setattr(search, "scored_documents", counted)
            rows = kind(spark, index.base).bm25(requests).collect()
        return sorted((r.request_id, r["rank"], r.doc_id, round(r.score, 9)) for r in rows)

    assert hits(search.KeywordIndex) == hits(Unbounded)
    assert scored["KeywordIndex"] < scored["Unbounded"] / 2


@pytest.mark.parametrize("name", ["kb_search_saved_index", "kb_keyword_search", "kb_vector_nearest", "kb_release_answer_changes", "search_request_stream_answers"])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_many_questions_are_answered_in_blocks_of_documents(spark, request, monkeypatch, folder, name):
    monkeypatch.setattr(search, "JOINED_POSTINGS", 0)
    monkeypatch.setattr(search, "BLOCK_POSTINGS", 5_000)
    monkeypatch.setattr(search, "BLOCK_QUESTIONS", 20)
    monkeypatch.setattr(search, "_join_terms", None)  # questions are not joined to postings
    jobs = next(m for m in (index_updates, knowledge, streams) if hasattr(m, name))
    tables = request.getfixturevalue(folder)
    assert_same(getattr(jobs, name)(spark, tables), tables, getattr(jobs, name.upper() + "_SQL"))


def test_only_ids_are_shuffled_to_index_a_table(spark):
    texts = spark.createDataFrame(OLD, DOCS)
    assert "Exchange" not in search.postings(texts, keep=["category"])._jdf.queryExecution().executedPlan().toString()
    twice = search.by_term(search.postings(texts.union(texts.where("doc_id = 'same'"))))
    assert {(r.term, r.tf) for r in twice.where("doc_id = 'same'").collect()} == {("red", 2), ("apples", 4), ("and", 2), ("green", 2)}


def test_postings_are_stored_as_a_list_for_each_term_and_category(spark, tmp_path):
    index = search.KeywordIndex.build(spark.createDataFrame(OLD, DOCS).coalesce(1), f"{tmp_path}/index")
    stored = spark.read.parquet(index.path("postings"))
    assert stored.count() == stored.select("term", "category").distinct().count() < index.postings.count()
    apples = index.postings.where("term = 'apples'").drop("bucket").collect()
    assert sorted(map(tuple, apples)) == [("gone", "apples", 1, 3, "fruit"), ("same", "apples", 2, 5, "fruit")]


def test_blocks_of_documents_are_shuffled_with_their_terms_as_one_text(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(search, "JOINED_POSTINGS", 0)
    index = search.KeywordIndex.build(spark.createDataFrame(OLD, DOCS), f"{tmp_path}/index")
    hits = index.bm25(spark.createDataFrame([(1, "apples sand", None)], "request_id long, query_text string, category string"))
    assert "array_join(terms" in hits._jdf.queryExecution().toString()
    assert {r.doc_id for r in hits.collect()} == {"same", "gone", "edited"}


def test_ascii_texts_are_split_without_regular_expressions(spark):
    texts = ["", "  ", "One", "two words", "A1-b2_C3\n\tEnd.", "x", "...", "last\x7fone ", "UPPER lower UPPER"]
    rows = spark.createDataFrame([(str(i), t) for i, t in enumerate([*texts, "Größe İst ΣΑΣ 配送", None])], "doc_id string, content string")
    expected = {r.doc_id: r.t for r in rows.select("doc_id", text.tokens("content").alias("t")).collect()}
    assert text.ascii_tokens(pa.array([t + " " for t in texts])).to_pylist() == [expected[str(i)] for i in range(len(texts))]
    assert text.ascii_tokens(pa.array([t + " " for t in texts])[3:5]).to_pylist() == [expected["3"], expected["4"]]
    found = {r.doc_id: dict(zip(r.terms, r.tfs)) for r in search.postings(rows).collect()}
    assert found == {k: {w: t.count(w) for w in t} for k, t in expected.items() if t}


def test_documents_are_shuffled_once_for_many_thousand_questions(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(search, "JOINED_POSTINGS", 0)
    index = search.KeywordIndex.build(spark.createDataFrame(OLD, DOCS), f"{tmp_path}/index")
    category = "if(id % 3 = 0, null, if(id % 3 = 1, 'fruit', 'none')) as category"
    requests = spark.range(12_000).selectExpr("id as request_id", "concat('apples ', id) as query_text", category)
    odd = spark.createDataFrame([(-1, None, None), (-2, "", "fruit"), (-3, "apples 0", None)], "request_id long, query_text string, category string")
    hits = index.cosine(requests.unionByName(odd))
    assert "sequence(0, 1" not in hits._jdf.queryExecution().analyzed().toString()
    found = {}
    for r in hits.collect():
        found.setdefault(r.request_id, []).append(r.doc_id)
    assert set(found) == {i for i in range(12_000) if i % 3 < 2} | {-3}
    assert {tuple(sorted(ids)) for ids in found.values()} == {("gone", "same")}
