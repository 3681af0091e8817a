"""Streaming jobs, run to completion over what has been delivered.

Each job starts its stream with an ``availableNow`` trigger, waits for it
and returns the table the stream maintains, read back from storage.  In
production the same streams run with processing-time triggers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from metricloom.jobs import knowledge
from metricloom.jobs.index_updates import APPLIED_SQL
from metricloom.runtime import fresh_dir
from metricloom.sources.catalog import read_table, table_path
from metricloom.streaming.answers import (
    SearchAnswerer,
    search_request_stream_source,
    tier_answers,
    tier_lookup_stream_source,
)
from metricloom.streaming.kb_stream import LiveIndex, change_stream, stored_stream

RUN_TO_END = {"availableNow": True}


def _maintained(spark: SparkSession, tables_dir: str) -> LiveIndex:
    root = fresh_dir(spark, "kb_stream")
    index = LiveIndex(spark, f"{root}/index")
    stored = stored_stream(spark, table_path(tables_dir, "kb_articles"))
    changes = change_stream(spark, table_path(tables_dir, "kb_article_changes"))
    index.maintain(stored, changes, f"{root}/checkpoint", RUN_TO_END).awaitTermination()
    return index


def kb_change_stream_apply(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply the delivered versions as a stream; return the resulting table."""
    return _maintained(spark, tables_dir).table()


KB_CHANGE_STREAM_APPLY_SQL = f"WITH {APPLIED_SQL}\nSELECT * FROM applied"


def kb_change_stream_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Maintain the keyword index from the change stream; return its postings."""
    return _maintained(spark, tables_dir).postings.select("doc_id", "term", "tf", "doc_len")


KB_CHANGE_STREAM_INDEX_SQL = f"WITH {APPLIED_SQL}\n" + knowledge.postings_sql("applied").strip()


def search_request_stream_answers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Answer streamed search requests by BM25 against the stored table."""
    root = fresh_dir(spark, "search_answers")
    answerer = SearchAnswerer(knowledge.saved_index(spark, tables_dir), f"{root}/results")
    q = answerer.start(
        search_request_stream_source(spark, table_path(tables_dir, "search_requests")), f"{root}/checkpoint", RUN_TO_END
    )
    q.awaitTermination()
    return answerer.read_results()


SEARCH_REQUEST_STREAM_ANSWERS_SQL = knowledge.KB_KEYWORD_SEARCH_SQL


def tier_lookup_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Answer streamed tier lookups against the customers table."""
    root = fresh_dir(spark, "tier_answers")
    customers = read_table(spark, tables_dir, "customers")
    q = tier_answers(
        tier_lookup_stream_source(spark, table_path(tables_dir, "tier_lookups")),
        customers,
        f"{root}/results",
        f"{root}/checkpoint",
        RUN_TO_END,
    )
    q.awaitTermination()
    return spark.read.parquet(f"{root}/results")


TIER_LOOKUP_STREAM_SQL = knowledge.CUSTOMER_TIER_LOOKUP_SQL
