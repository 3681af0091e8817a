"""Answer requests as they arrive: search questions and customer-tier lookups.

Both read their requests with Structured Streaming and checkpoint progress,
so a restart neither loses nor repeats answers.  Tier lookups are a
stream-static join written by the exactly-once Parquet sink.  Search answers
need a per-question top-k, so each micro-batch is answered in
``foreachBatch`` against a fixed index and written to its own batch folder;
a replayed batch rewrites the same folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from metricloom.functions.tiers import with_tier
from metricloom.operators import search
from metricloom.sources.catalog import SEARCH_REQUESTS, TIER_LOOKUPS
from metricloom.streaming.kb_stream import read_stream


def tier_answers(lookups: DataFrame, customers: DataFrame, sink: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Answer streaming tier lookups against a customers snapshot into a Parquet sink."""
    answered = with_tier(lookups, customers).select("lookup_id", "customer_id", "tier", "id_error")
    writer = answered.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append")
    return writer.trigger(**(trigger or {"processingTime": "1 minute"})).start(sink)


def tier_lookup_stream_source(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    return read_stream(spark, path, TIER_LOOKUPS, max_files_per_trigger)


def search_request_stream_source(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    return read_stream(spark, path, SEARCH_REQUESTS, max_files_per_trigger)


class SearchAnswerer:
    """Answers streaming search requests by BM25 against one index snapshot."""

    def __init__(self, index: search.KeywordIndex, results: str, k: int = search.DEFAULT_K):
        self.spark = index.spark
        self.index = index
        self.results = results.rstrip("/")
        self.k = k

    def answer(self, requests: DataFrame) -> DataFrame:
        hits = self.index.bm25(requests, self.k)
        titles = self.index.documents.select("doc_id", "title")
        return hits.join(titles, "doc_id").select("request_id", "rank", "doc_id", "title", "score")

    def start(self, requests: DataFrame, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
        def each(batch: DataFrame, batch_id: int) -> None:
            self.answer(batch).write.mode("overwrite").parquet(f"{self.results}/batch={batch_id:010d}")

        writer = requests.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint)
        return writer.trigger(**(trigger or {"processingTime": "1 minute"})).start()

    def read_results(self) -> DataFrame:
        return self.spark.read.parquet(self.results).select("request_id", "rank", "doc_id", "title", "score")
