"""A refreshed semantic index embeds only new and changed texts.

All documents in this file are made up for the tests.
"""

from __future__ import annotations

import numpy as np
import pytest

from metricloom.jobs import semantic
from metricloom.operators.embed import PandasEmbedder
from tests.test_index_updates import DOCS, NEW, OLD


@pytest.fixture()
def model(tmp_path):
    """A model that notes each text it is given in a file, as it runs in other processes."""
    seen = tmp_path / "seen"

    def load():
        def embed(texts):
            with seen.open("a") as f:
                f.writelines(f"{t}\n" for t in texts)
            return np.array([[len(t), 1.0] for t in texts])

        return embed

    def asked():
        texts = sorted(seen.read_text().splitlines()) if seen.exists() else []
        seen.write_text("")
        return texts

    return PandasEmbedder(load, 2), asked


def test_only_new_and_changed_texts_are_embedded(spark, tmp_path, model):
    embedder, asked = model
    stored = semantic.write_semantic_index(spark.createDataFrame(OLD, DOCS), f"{tmp_path}/stored", embedder)
    assert asked() == sorted(r[2] for r in OLD)
    new = spark.createDataFrame(NEW, DOCS)
    index = semantic.refresh_semantic_index(stored, new, f"{tmp_path}/new", embedder)
    assert asked() == ["", "dry sand and apples", "fresh apples", "wet Clay"]
    rows = {r.doc_id: r for r in index.collect()}
    assert {d for d, r in rows.items() if r.embedded_now} == {"edited", "cased", "added", "empty"}
    assert (rows["moved"].category, rows["named"].title) == ("market", "New name")
    assert all(rows[r[0]].embedding == [len(r[2]), 1.0] for r in NEW)
    again = semantic.refresh_semantic_index(index.drop("embedded_now"), new, f"{tmp_path}/again", embedder)
    assert asked() == []
    assert sorted(again.drop("embedded_now").collect()) == sorted(index.drop("embedded_now").collect())


def test_job_has_one_row_per_document(spark, odd):
    index = semantic.kb_semantic_index_refresh(spark, odd)
    assert index.count() == index.select("doc_id").distinct().count() > 0
    assert index.where("embedding is null or size(embedding) <> 256").count() == 0
