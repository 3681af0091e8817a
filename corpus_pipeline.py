"""Prepare a document corpus for training, stage by stage.

``STAGES`` names the stages in order.  Each is a function of ``(spark, docs,
tables_dir)`` and works on all that its predecessor kept; between stages the
documents are written as Parquet and read again.  All stages but the last
return the columns of ``documents``.

1. *toxicity* leaves out documents that the toxicity model rejects.
2. *near duplicates* keeps one document of each class of near copies.
3. *personal data* replaces personal data in the texts by its kind.
4. *source mix* repeats or leaves out documents so that sources meet their
   target weights.
5. *token ids* encodes every text for training.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from metricloom.llm import jaccard, jobs, mixing, pii, sentencepiece_bpe, toxicity
from metricloom.llm.storage import read, stored


def drop_toxic_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return toxicity.drop_toxic(docs, jobs.toxicity_model(spark, tables_dir))


def keep_one_near_duplicate(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return jaccard.keep_one_of_each(docs)


def redact_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return pii.redact(docs, pii.fit(docs))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return mixing.repeat_documents(docs)


def encode_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return sentencepiece_bpe.encode_documents(docs, sentencepiece_bpe.model_bytes())


STAGES = [
    ("toxicity", drop_toxic_documents),
    ("near duplicates", keep_one_near_duplicate),
    ("personal data", redact_personal_data),
    ("source mix", mix_sources),
    ("token ids", encode_texts),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages, applied to the ``documents`` table of ``tables_dir``."""
    docs = read(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
