"""Keep the knowledge-base table and its keyword index current from a change stream.

The stored table and the delivered document versions are read as one stream.
Keyed state holds how new each document's newest version is, so a late or
replayed version is dropped before its text is tokenized; what passes is newer
than all that came before, whatever the order of arrival.  Each micro-batch
writes the versions that passed, their postings and the changes they make to
the term counts to folders of its own, and writes the same folders again when it
is replayed after a failure.  Progress and state are checkpointed together, so
a restart resumes where the stream stopped.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from metricloom.operators import kb, search
from metricloom.runtime import path_exists
from metricloom.sources.catalog import KB_ARTICLES, KB_CHANGES, TableSpec

DEFAULT_TARGET_LAG = dt.timedelta(hours=1)


def stream_path(path: str) -> str:
    """A streaming source path for a folder of Parquet files or a single file.

    The file source lists a folder or a glob; a single ``*.parquet`` file
    is turned into a glob that matches exactly that file.
    """
    if path.endswith(".parquet") and "[" not in path:
        return f"{path[:-1]}[{path[-1]}]"
    return path


def read_stream(spark: SparkSession, path: str, spec: TableSpec, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the rows of Parquet files at ``path`` with the declared schema."""
    reader = spark.readStream.schema(spec.schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return spec.conform(reader.parquet(stream_path(path)))


def default_trigger(target_lag: dt.timedelta = DEFAULT_TARGET_LAG) -> dict:
    """A processing-time trigger at half the target lag, leaving room for the batch itself."""
    seconds = max(int(target_lag.total_seconds() // 2), 1)
    return {"processingTime": f"{seconds} seconds"}


VERSION = "doc_id string, title string, content string, category string, last_updated timestamp_ntz, change_id long"


def stored_stream(spark: SparkSession, path: str) -> DataFrame:
    """The documents stored at ``path`` as a stream of versions without ``change_id``."""
    stored = read_stream(spark, path, KB_ARTICLES)
    return stored.select(*kb.KB_COLUMNS, *[F.lit(None).cast(KB_CHANGES.column(c).dtype).alias(c) for c in ("change_id", "batch_id", "arrived_at")])


def newest_so_far(versions: DataFrame) -> DataFrame:
    """Of each document in a streamed micro-batch its newest version, if that is newer than all before.

    The order is that of :func:`metricloom.operators.kb.newest_versions`.  The
    state of a document is two numbers.  Texts pass through Python workers in
    Arrow batches; ``spark.sql.execution.arrow.maxRecordsPerBatch`` bounds them.
    """
    micros = F.unix_micros(F.col("last_updated").cast("timestamp"))
    ordered = versions.select(
        *kb.KB_COLUMNS,
        "change_id",
        F.coalesce(micros, F.lit(-(1 << 62))).alias("moment"),
        F.coalesce("change_id", F.lit(-(1 << 62))).alias("version"),
    )

    def pick(key: tuple, parts: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        seen = state.getOption or (-(1 << 63), -(1 << 63))
        newest = None
        for part in parts:
            last = part.sort_values(["moment", "version"]).iloc[-1:]
            place = (int(last["moment"].iloc[0]), int(last["version"].iloc[0]))
            if place > tuple(seen):
                seen, newest = place, last
        if newest is not None:
            state.update(seen)
            yield newest.drop(columns=["moment", "version"])

    return ordered.groupBy("doc_id").applyInPandasWithState(
        pick, VERSION, "moment long, version long", "append", GroupStateTimeout.NoTimeout
    )


class LiveIndex(search.KeywordIndex):
    """A document table and its keyword index, kept current by a stream.

    ``documents``, ``words`` (the postings grouped by document) and
    ``term_changes`` below ``base`` have a folder for each micro-batch.  A
    document's row of the highest batch counts.  It can be searched like any other
    index; ``save`` copies its present state to one that is laid out by term.
    """

    SCHEMAS = {
        "documents": f"{VERSION}, content_hash string, doc_len int, norm double, batch long",
        "words": "doc_id string, category string, doc_len int, terms array<string>, tfs array<int>, batch long",
        "term_changes": "term string, df long, batch long",
    }

    def _all(self, part: str) -> DataFrame:
        if not path_exists(self.spark, self.path(part)):
            return self.spark.createDataFrame([], self.SCHEMAS[part])
        return self.spark.read.schema(self.SCHEMAS[part]).parquet(self.path(part))

    def _current(self, part: str, before: int | None = None) -> DataFrame:
        """Rows of each document's newest version, or of the newest written ``before`` a batch."""
        upto = F.lit(True) if before is None else F.col("batch") < before
        versions = self._all("documents").where(upto).select("doc_id", "batch")
        last = versions.groupBy("doc_id").agg(F.max("batch").alias("last"), F.count("*").alias("n")).where("n > 1")
        # As many rows as documents were replaced, not as there are documents.
        replaced = versions.join(last, "doc_id").where("batch < last").select("doc_id", "batch")
        return self._all(part).where(upto).join(replaced, ["doc_id", "batch"], "left_anti")

    def table(self) -> DataFrame:
        return self._current("documents").select(*kb.KB_COLUMNS)

    @property
    def documents(self) -> DataFrame:
        return self._current("documents").select("doc_id", "title", "category", "last_updated", "content_hash", "doc_len", "norm")

    @property
    def postings(self) -> DataFrame:
        return search.by_term(self.words).select("doc_id", "term", "tf", "doc_len", "category")

    @property
    def words(self) -> DataFrame:
        return self._current("words").drop("batch")

    def postings_of(self, terms: DataFrame) -> DataFrame:
        return self.postings

    @property
    def terms(self) -> DataFrame:
        return self._all("term_changes").groupBy("term").agg(F.sum("df").alias("df")).where("df > 0")

    @property
    def corpus(self) -> DataFrame:
        return search.corpus_row(self.documents, self.terms)

    @property
    def bounds(self) -> None:
        """None: they change with every batch.  Searches score all documents that hold a word asked."""

    def save(self, base: str) -> search.KeywordIndex:
        """Write the present state as an index laid out by term; nothing is tokenized."""
        index = search.KeywordIndex(self.spark, base)
        index._write_words(self.words)
        return index._write_rest(self.documents)

    def apply(self, newest: DataFrame, batch: int) -> None:
        """Write versions that are newer than those stored, at most one of each document."""

        def write(df: DataFrame, part: str) -> DataFrame:
            df.write.mode("overwrite").parquet(f"{self.path(part)}/batch={batch}")
            return self.spark.read.schema(df.schema).parquet(f"{self.path(part)}/batch={batch}")

        words = write(search.postings(newest, keep=["category"]), "words")
        figures = search.document_figures(words)
        hashed = newest.withColumn("content_hash", search.text_hash())
        documents = write(hashed.join(figures, "doc_id", "left").fillna({"doc_len": 0, "norm": 0.0}), "documents")
        gone = self._current("words", batch).join(documents.select("doc_id"), "doc_id", "left_semi")
        counted = search.by_term(words).select("term", F.lit(1).alias("df")).unionByName(search.by_term(gone).select("term", F.lit(-1).alias("df")))
        write(counted.groupBy("term").agg(F.sum("df").alias("df")).where("df <> 0"), "term_changes")

    def maintain(
        self,
        stored: DataFrame,
        changes: DataFrame,
        checkpoint: str,
        trigger: dict | None = None,
        target_lag: dt.timedelta = DEFAULT_TARGET_LAG,
    ) -> StreamingQuery:
        """Start from the streamed table ``stored`` and apply the streamed ``changes``.

        Refused versions go to ``quarantine`` with their reasons.  ``trigger``
        defaults to a processing-time trigger at half the target lag; pass
        ``{"availableNow": True}`` to process what is there and stop.
        """
        none = F.lit(None).cast("array<string>")
        newest = newest_so_far(stored.unionByName(changes.where(kb.is_valid_version()))).withColumn("reasons", none)
        refused = changes.where(~kb.is_valid_version()).select(*kb.KB_COLUMNS, "change_id", kb.refusal_reasons().alias("reasons"))

        def each(batch: DataFrame, batch_id: int) -> None:
            batch = batch.persist()
            try:
                bad = batch.where("reasons is not null").dropDuplicates(["change_id"])
                bad.write.mode("overwrite").parquet(f"{self.path('quarantine')}/batch={batch_id}")
                self.apply(batch.where("reasons is null").drop("reasons"), batch_id)
            finally:
                batch.unpersist()

        writer = newest.unionByName(refused).writeStream.foreachBatch(each).option("checkpointLocation", checkpoint)
        return writer.trigger(**(trigger or default_trigger(target_lag))).start()


def change_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Delivered document versions at ``path`` as a stream."""
    return read_stream(spark, path, KB_CHANGES, max_files_per_trigger)
