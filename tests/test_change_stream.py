"""The maintained table and index do not depend on how changes arrive.

All documents in this file are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import random

from metricloom.operators import search
from metricloom.sources.catalog import KB_CHANGES
from metricloom.streaming.kb_stream import LiveIndex, change_stream, stored_stream

DOCS = "doc_id string, title string, content string, category string, last_updated timestamp_ntz"
DAY = [dt.datetime(2024, 1, d) for d in range(1, 10)]
STORED = [("a", "A", "old text", "x", DAY[3]), ("b", "B", "no date", "x", None), ("c", "C", "stays", "x", DAY[8])]
# change_id, doc_id, content, last_updated
CHANGES = [
    (1, "a", "first", DAY[3]),
    (2, "a", "same day wins", DAY[3]),
    (3, "a", "too old", DAY[1]),
    (4, "b", "dated now", DAY[0]),
    (5, "c", "late", DAY[7]),
    (6, "d", "new one", DAY[2]),
    (7, "d", "new two", DAY[4]),
    (8, "e", None, DAY[4]),
]
NEWEST = {"a": "same day wins", "b": "dated now", "c": "stays", "d": "new two"}


def as_frame(spark, rows):
    return spark.createDataFrame([tuple(r[f.name] for f in KB_CHANGES.schema) for r in rows], KB_CHANGES.schema)


def test_order_batches_replays_and_restarts_do_not_matter(spark, tmp_path):
    rows = [
        {"change_id": i, "batch_id": 1, "doc_id": d, "title": d, "content": c, "category": "x", "last_updated": t, "arrived_at": t}
        for i, d, c, t in CHANGES
    ]
    spark.createDataFrame(STORED, DOCS).write.parquet(f"{tmp_path}/stored")
    for seed in (1, 2):
        source, root = tmp_path / f"source{seed}", f"{tmp_path}/index{seed}"
        order = rows + rows[:3]  # some are delivered twice
        random.Random(seed).shuffle(order)
        index = LiveIndex(spark, root)
        for part in (order[:6], order[6:]):  # the second part arrives after a stop
            for row in part:
                as_frame(spark, [row]).coalesce(1).write.mode("append").parquet(str(source))
            changes = change_stream(spark, str(source), max_files_per_trigger=3)
            stored = stored_stream(spark, f"{tmp_path}/stored")
            index.maintain(stored, changes, f"{root}-progress", {"availableNow": True}).awaitTermination()
        for _ in range(2):
            assert {r.doc_id: r.content for r in index.table().collect()} == NEWEST
            expected = search.KeywordIndex.build(index.table(), f"{root}-built-{_}")
            saved = index.save(f"{root}-saved-{_}")
            for part in ("documents", "terms", "corpus"):
                assert sorted(getattr(index, part).collect(), key=str) == sorted(getattr(expected, part).collect(), key=str)
            assert sorted(index.postings.collect()) == sorted(expected.postings.drop("bucket").collect())
            assert sorted(saved.postings.collect()) == sorted(expected.postings.collect())
            # The last micro-batch is written once more, as after a failure.
            last = index._all("documents").agg({"batch": "max"}).first()[0]
            versions = index._all("documents").where(f"batch = {last}").select(*index.table().columns, "change_id")
            index.apply(spark.createDataFrame(versions.collect(), versions.schema), last)
        refused = spark.read.parquet(f"{root}/quarantine").collect()
        assert {(r.change_id, *r.reasons) for r in refused} == {(8, "null_content")}


def test_late_and_replayed_versions_are_not_tokenized(spark, tmp_path, monkeypatch):
    seen, postings = [], search.postings

    def counted(docs, *args, **options):
        seen.extend(r.content for r in docs.select("content").collect())
        return postings(docs, *args, **options)

    monkeypatch.setattr(search, "postings", counted)
    spark.createDataFrame(STORED, DOCS).write.parquet(f"{tmp_path}/stored")
    index = LiveIndex(spark, f"{tmp_path}/index")
    version = lambda i, text, day: dict(change_id=i, batch_id=1, doc_id="a", title="A", content=text, category="x", last_updated=day, arrived_at=day)
    for rows in ([version(1, "new", DAY[5])], [version(2, "late", DAY[4]), version(1, "new", DAY[5])], [version(3, "newer", DAY[6])]):
        as_frame(spark, rows).write.mode("append").parquet(f"{tmp_path}/changes")
        changes = change_stream(spark, f"{tmp_path}/changes")
        stored = stored_stream(spark, f"{tmp_path}/stored")
        index.maintain(stored, changes, f"{tmp_path}/progress", {"availableNow": True}).awaitTermination()
    assert sorted(seen) == ["new", "newer", "no date", "stays"]


def test_a_document_has_one_row_of_words_whatever_its_text(spark, tmp_path):
    texts = {"a": "one two two", "b": None, "c": "", "d": "Été 2024, İstanbul", None: "no id", "e": "one --- one"}
    stored = [(d, "T", text, None if d == "e" else "x", DAY[0]) for d, text in texts.items()]
    spark.createDataFrame(stored, DOCS).write.parquet(f"{tmp_path}/stored")
    as_frame(spark, []).write.parquet(f"{tmp_path}/changes")
    index = LiveIndex(spark, f"{tmp_path}/index")
    changes, table = change_stream(spark, f"{tmp_path}/changes"), stored_stream(spark, f"{tmp_path}/stored")
    index.maintain(table, changes, f"{tmp_path}/progress", {"availableNow": True}).awaitTermination()
    words = {r.doc_id: dict(zip(r.terms, r.tfs)) for r in index._all("words").collect()}
    assert words == {
        "a": {"one": 1, "two": 2},
        "d": {"été": 1, "2024": 1, "istanbul": 1},
        None: {"no": 1, "id": 1},
        "e": {"one": 2},
    }
    expected = search.KeywordIndex.build(index.table(), f"{tmp_path}/built")
    for part in ("documents", "terms", "corpus"):
        assert sorted(getattr(index, part).collect(), key=str) == sorted(getattr(expected, part).collect(), key=str)
    assert sorted(index.postings.collect(), key=str) == sorted(expected.postings.drop("bucket").collect(), key=str)
