"""Schema evolution of the stored knowledge-base table: an exact round trip."""

from __future__ import annotations

import dataclasses

import pytest
from pyspark.sql import functions as F

from metricloom.jobs import knowledge
from metricloom.operators.tables import evolve
from metricloom.sources.catalog import KB_ARTICLES, read_table


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_evolve_adds_default_and_keeps_rows(spark, request, folder):
    tables = request.getfixturevalue(folder)
    before = read_table(spark, tables, "kb_articles")
    after = knowledge.kb_schema_evolve(spark, tables)
    assert after.columns == before.columns + ["language"]
    assert after.filter(F.col("language").isNull() | (F.col("language") != "und")).count() == 0
    kept = after.drop("language")
    assert kept.exceptAll(before).count() == 0
    assert before.exceptAll(kept).count() == 0


def test_evolve_refuses_to_drop_unless_allowed(spark, sf001):
    df = read_table(spark, sf001, "kb_articles")
    narrower = dataclasses.replace(KB_ARTICLES, columns=tuple(c for c in KB_ARTICLES.columns if c.name != "title"))
    with pytest.raises(ValueError, match="drops columns"):
        evolve(df, narrower)
    assert "title" not in evolve(df, narrower, allow_drop=True).columns
