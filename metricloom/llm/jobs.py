"""Corpus jobs: each applies one operator to a whole table of ``tables_dir``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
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
    whitening,
)
from metricloom.llm.storage import read, stored

URL_RULES = {
    "net/": "block",
    "example.net/en/": "allow",
    "example.com/de/": "block",
    "org/fr/": "allow",
}


def judge_page_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every page's URL."""
    return url_filter.judge_urls(read(spark, tables_dir, "pages"), URL_RULES)


def encode_document_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts and digests of every document's piece ids and decoded text."""
    docs = read(spark, tables_dir, "documents")
    return sentencepiece_bpe.encode_documents(docs, sentencepiece_bpe.model_bytes(), with_ids=False)


def mix_document_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words the mix takes from every document so that sources meet their targets."""
    return mixing.mix(read(spark, tables_dir, "documents"))


def _held_out() -> Column:
    """Documents whose labels are never learnt from: a quarter, chosen by checksum of the id; none without id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))


def toxicity_model(spark: SparkSession, tables_dir: str) -> toxicity.ToxicityModel:
    """The toxicity model fitted to the labelled documents that are not held out."""
    labels = read(spark, tables_dir, "labels").where(~_held_out())
    return toxicity.fit(read(spark, tables_dir, "documents"), labels)


def score_document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score, decision and offending spans of every document."""
    docs = read(spark, tables_dir, "documents")
    scored = toxicity.score_documents(docs, toxicity_model(spark, tables_dir))
    return scored.select("doc_id", _held_out().alias("held_out"), "score", "predicted", "spans")


def scan_document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence notices of every document."""
    docs = read(spark, tables_dir, "documents")
    return licenses.scan_documents(docs, licenses.fit(docs))


def find_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document: counts per kind and all spans."""
    docs = read(spark, tables_dir, "documents")
    found = pii.find(docs, pii.fit(docs))
    return found.withColumn("base", F.sha2("base", 256)).withColumnRenamed("base", "base_sha256")


def remove_repeated_document_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the passages that occur before in the corpus."""
    return sentence_spans.remove_repeated_passages(read(spark, tables_dir, "documents"))


def link_near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate class, links and copies of every document."""
    return jaccard.near_duplicates(read(spark, tables_dir, "documents"))


def search_embeddings_exactly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 10 best rows by inner product for every hundredth embedding."""
    return exact_search.exact_neighbours(read(spark, tables_dir, "embeddings"), F.col("vec_id") % 100 == 0, 10).select(
        "query_id", "rank", "vec_id", F.col("score").cast("long").alias("score")
    )


def search_embeddings_nearby(spark: SparkSession, tables_dir: str) -> DataFrame:
    """About the 20 nearest rows for every twentieth embedding."""
    return posting_lists.near_neighbours(read(spark, tables_dir, "embeddings"), F.col("vec_id") % 20 == 0, 20)


def whiten_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 16 leading whitened components of every embedding, fitted to each distinct vector once.

    ``deviation`` is the squared distance from the mean, times ``n`` squared;
    it is NULL where a long cannot hold it.
    """
    vectors = whitening.whole_numbers(read(spark, tables_dir, "embeddings"), 64, 1_000_000)
    model = whitening.fit(stored(vectors.select("v").distinct(), "distinct-vectors"))
    sums = F.array(*[F.lit(s).cast("long") for s in model.sums]).cast("array<long>")
    off = F.zip_with("v", sums, lambda x, s: F.try_subtract(F.try_multiply(x, F.lit(model.n).cast("long")), s))
    deviation = F.aggregate(off, F.lit(0).cast("long"), lambda total, d: F.try_add(total, F.try_multiply(d, d)))
    explained = F.array(*[F.lit(e) for e in model.explained]).cast("array<double>")
    rows = whitening.whiten(vectors, model).select("vec_id", deviation.alias("deviation"), "whitened")  # once for each row
    return rows.select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id",
        (F.col("at") + 1).alias("component"),
        F.lit(model.n).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(explained, F.col("at")).alias("explained"),
        F.lit(model.identity_error).alias("identity_error"),
    )
