"""Keyword index, BM25 and cosine search.

The index is a postings table ``(doc_id, term, tf, doc_len)``.  Words are
counted within each text, so neither texts nor single words are shuffled.
The index is written once (:class:`KeywordIndex`) and read by searches.
Searching a few questions joins their terms to the postings on ``term`` (an
equi-join), so only documents that share a term with a question are ever
scored.  Many questions with common words would make that join as large as
questions times documents; they are answered in blocks of documents instead,
and only the best of each block leave it.  Identical questions (same distinct
terms and filter) are scored once and the hits joined back to each request.
Per-question top-k filters directly on ``row_number`` so Spark applies a
partial per-partition limit before the shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from metricloom.functions.text import ascii_tokens, is_ascii, tokens
from metricloom.operators.topn import top_n_per_group

# BM25 parameters (Robertson and Zaragoza, 2009).
BM25_K1 = 1.2
BM25_B = 0.75
# Scores are ranked after rounding to this many places, then by doc_id.
SCORE_PLACES = 6
DEFAULT_K = 5
# A term held by more documents than this is split over several tasks.
ROWS_PER_TASK = 1_000_000
# Folders that postings are dealt into by term.
TERM_BUCKETS = 64
# Questions whose words have more postings than this in all are answered in blocks.
JOINED_POSTINGS = 5_000_000
# Size of a block: postings of its documents, and questions.  Documents are shuffled once for each block of questions.
BLOCK_POSTINGS = 1_000_000
BLOCK_QUESTIONS = 30_000


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replaces each text by its distinct terms and how often each occurs.

    The last two columns are an ASCII text, or NULL, and the tokens of any other text.
    """
    for batch in batches:
        plain = pc.is_valid(batch.column(batch.num_columns - 2))
        for part, is_plain in ((batch.filter(plain), True), (batch.filter(pc.invert(plain)), False)):
            if part.num_rows:
                *kept, text, toks = part.columns
                yield _counted(kept, batch.schema.names[:-2], ascii_tokens(text) if is_plain else toks)


def _counted(kept: list[pa.Array], names: list[str], texts: pa.ListArray) -> pa.RecordBatch:
    sizes = pc.list_value_length(texts).to_numpy(zero_copy_only=False).astype(np.int64)
    words = texts.flatten().dictionary_encode()
    vocabulary = max(len(words.dictionary), 1)
    of_text = np.repeat(np.arange(len(sizes)), sizes) * vocabulary + words.indices.to_numpy(zero_copy_only=False)
    distinct, tf = np.unique(of_text, return_counts=True)
    ends = np.searchsorted(distinct, np.arange(len(sizes) + 1) * vocabulary).astype(np.int32)
    terms = pa.ListArray.from_arrays(ends, words.dictionary.take(pa.array(distinct % vocabulary)))
    counts = pa.ListArray.from_arrays(ends, pa.array(tf.astype(np.int32)))
    return pa.RecordBatch.from_arrays([*kept, pa.array(sizes.astype(np.int32)), terms, counts], [*names, "doc_len", "terms", "tfs"])


def postings(docs: DataFrame, key: str = "doc_id", text: str = "content", keep: Sequence[str] = ()) -> DataFrame:
    """Postings grouped by document: ``(key, *keep, doc_len, terms, tfs)``.

    ``doc_len`` is the document's token count; ``tfs`` tells how often each of
    ``terms`` occurs.  Documents without tokens give no rows.  Each text is
    tokenized once, where it is read.  Rows that share their key, length and
    ``keep`` are one document.
    """
    plain = F.when(is_ascii(text), F.concat(text, F.lit(" ")))
    toks = docs.select(key, *keep, plain.alias("_plain"), F.when(~is_ascii(text), tokens(text)).alias("_toks"))
    counts = [("doc_len", T.IntegerType()), ("terms", T.ArrayType(T.StringType())), ("tfs", T.ArrayType(T.IntegerType()))]
    kept = T.StructType([*toks.schema.fields[:-2], *[T.StructField(*c) for c in counts]])
    counted = toks.mapInArrow(_count_words, kept).where("doc_len > 0")
    repeated = docs.groupBy(key).count().where("count > 1")
    return counted if repeated.isEmpty() else by_document(by_term(counted), key, keep)


def by_term(post: DataFrame) -> DataFrame:
    """Grouped postings as one row per document and term: ``(..., term, tf)``."""
    pairs = post.withColumn("_p", F.explode(F.arrays_zip("terms", "tfs"))).drop("terms", "tfs")
    return pairs.withColumns({"term": F.col("_p.terms"), "tf": F.col("_p.tfs")}).drop("_p")


def by_document(post: DataFrame, key: str = "doc_id", keep: Sequence[str] = ()) -> DataFrame:
    """The reverse of :func:`by_term`; counts of the same document and term are added."""
    counted = post.groupBy(key, *keep, "doc_len", "term").agg(F.sum("tf").cast("int").alias("tf"))
    pairs = counted.groupBy(key, *keep, "doc_len").agg(F.sort_array(F.collect_list(F.struct("term", "tf"))).alias("_p"))
    return pairs.select(key, *keep, "doc_len", F.col("_p.term").alias("terms"), F.col("_p.tf").alias("tfs"))


def _turn_to_terms(average: float) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Turns grouped postings from documents with their terms into terms with their documents, batch by batch.

    ``best`` has the highest weight of the term in each of ``DEFAULT_K`` groups of documents.
    """

    def turned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row = np.repeat(np.arange(batch.num_rows), pc.list_value_length(batch["terms"]).to_numpy(zero_copy_only=False))
            words, categories = batch["terms"].flatten().dictionary_encode(), batch["category"].dictionary_encode()
            kinds = len(categories.dictionary) + 1  # the last is NULL
            category = categories.indices.fill_null(kinds - 1).to_numpy(zero_copy_only=False).astype(np.int64)
            pair = words.indices.to_numpy(zero_copy_only=False) * np.int64(kinds) + category[row]
            order = np.argsort(pair, kind="stable")
            pair, row, tf = pair[order], row[order], batch["tfs"].flatten().to_numpy(zero_copy_only=False)[order]
            first = np.diff(pair, prepend=-1) != 0
            starts, length = np.flatnonzero(first), batch["doc_len"].to_numpy(zero_copy_only=False)[row]
            best = np.zeros((len(starts), DEFAULT_K))
            group = batch["_group"].to_numpy(zero_copy_only=False)[row]
            np.maximum.at(best, (np.cumsum(first) - 1, group), occurrence_weight(tf, length, average))
            ends, kind = np.append(starts, len(pair)).astype(np.int32), pair[starts] % kinds
            columns = {
                "term": words.dictionary.take(pa.array(pair[starts] // kinds)),
                "category": categories.dictionary.take(pa.array(kind, mask=kind == kinds - 1)),
                "df": pa.array(np.diff(ends)),
                "best": pa.ListArray.from_arrays(np.arange(len(starts) + 1, dtype=np.int32) * DEFAULT_K, pa.array(best.ravel())),
                "doc_ids": pa.ListArray.from_arrays(ends, batch["doc_id"].take(pa.array(row))),
                "tfs": pa.ListArray.from_arrays(ends, pa.array(tf)),
                "doc_lens": pa.ListArray.from_arrays(ends, pa.array(length)),
            }
            yield pa.RecordBatch.from_pydict(columns)

    return turned


@dataclass(frozen=True)
class CorpusStats:
    document_count: int
    token_count: int
    avg_doc_len: float | None


def corpus_statistics(docs: DataFrame, text: str = "content") -> DataFrame:
    """One row: document_count, token_count, vocabulary_size, avg_doc_len."""
    per_doc = docs.select(tokens(text).alias("_t"))
    totals = per_doc.agg(
        F.count(F.lit(1)).cast("bigint").alias("document_count"),
        F.coalesce(F.sum(F.size("_t")), F.lit(0)).cast("bigint").alias("token_count"),
    )
    vocab = per_doc.select(F.explode("_t").alias("term")).groupBy("term").agg(F.lit(1).alias("_one"))
    vocab_n = vocab.agg(F.count(F.lit(1)).cast("bigint").alias("vocabulary_size"))
    tagged = totals.select(
        "document_count", "token_count", F.lit(None).cast("bigint").alias("vocabulary_size")
    ).unionByName(vocab_n.select(F.lit(None).cast("bigint").alias("document_count"), F.lit(None).cast("bigint").alias("token_count"), "vocabulary_size"))
    out = tagged.agg(
        F.max("document_count").alias("document_count"),
        F.max("token_count").alias("token_count"),
        F.coalesce(F.max("vocabulary_size"), F.lit(0)).cast("bigint").alias("vocabulary_size"),
    )
    return out.select(
        "document_count",
        "token_count",
        "vocabulary_size",
        F.when(F.col("document_count") > 0, F.col("token_count") / F.col("document_count")).cast("double").alias("avg_doc_len"),
    )


def question_terms(requests: DataFrame, key: str = "request_id", text: str = "query_text", category: str | None = "category"):
    """Questions reduced to distinct term sets.

    Returns ``(requests_keyed, terms)``: each request with a ``_qkey`` naming
    its (distinct sorted terms, category filter), and one row per
    ``(_qkey, term, _qcat)`` for the distinct questions.  Requests with no
    token get no ``_qkey`` rows in ``terms``.
    """
    cat = F.col(category) if category else F.lit(None).cast("string")
    terms = F.array_sort(F.array_distinct(tokens(text)))
    keyed = requests.select(key, cat.alias("_qcat"), terms.alias("_qterms")).withColumn(
        "_qkey",
        F.sha2(F.concat_ws("\u0001", F.array_join("_qterms", " "), F.coalesce(F.col("_qcat"), F.lit("\u0000"))), 256),
    )
    distinct_q = keyed.filter(F.size("_qterms") > 0).groupBy("_qkey").agg(
        F.first("_qterms").alias("_qterms"), F.first("_qcat", ignorenulls=False).alias("_qcat")
    )
    qt = distinct_q.select("_qkey", "_qcat", F.explode("_qterms").alias("term"))
    return keyed.select(key, "_qkey"), qt


def _join_terms(qt: DataFrame, post: DataFrame, terms: DataFrame, key: str, category_col: str | None) -> DataFrame:
    """Question terms joined to the postings of the same term (and category).

    A term held by more than ``ROWS_PER_TASK`` documents is salted: its
    postings are spread over several salt values by document hash and the
    question rows for it are replicated once per salt, so a very common
    term does not land in one task.  The hot-term table is bounded by
    postings / ROWS_PER_TASK rows and is broadcast.
    """
    hot = F.broadcast(
        terms.filter(F.col("df") > ROWS_PER_TASK).select(
            F.col("term").alias("_ht"), F.ceil(F.col("df") / F.lit(ROWS_PER_TASK)).cast("int").alias("_salts")
        )
    )
    p = post.join(hot, post["term"] == hot["_ht"], "left").withColumn(
        "_salt", F.when(F.col("_salts").isNull(), F.lit(0)).otherwise(F.pmod(F.xxhash64(key), F.col("_salts")).cast("int"))
    ).drop("_ht", "_salts")
    q = qt.join(hot, qt["term"] == hot["_ht"], "left").withColumn(
        "_qsalt",
        F.explode(F.when(F.col("_salts").isNull(), F.array(F.lit(0))).otherwise(F.sequence(F.lit(0), F.col("_salts") - 1))),
    ).drop("_ht", "_salts").withColumnRenamed("term", "_qterm")
    cond = (p["term"] == q["_qterm"]) & (p["_salt"] == q["_qsalt"])
    if category_col:
        cond = cond & (q["_qcat"].isNull() | (p[category_col] == q["_qcat"]))
    return p.join(q, cond, "inner").drop("_salt", "_qsalt", "_qterm")


def document_figures(post: DataFrame, key: str = "doc_id") -> DataFrame:
    """Length and vector norm of every document in grouped postings: ``(key, doc_len, norm)``."""
    squares = F.aggregate("tfs", F.lit(0.0), lambda total, tf: total + tf.cast("double") * tf)
    return post.groupBy(key).agg(F.first("doc_len").alias("doc_len"), F.sqrt(F.sum(squares)).alias("norm"))


def described(docs: DataFrame, figures: DataFrame, key: str = "doc_id", text: str = "content") -> DataFrame:
    """What an index keeps of each document: display data, a hash of its text, length and norm."""
    kept = docs.select(key, "title", "category", "last_updated", text_hash(text).alias("content_hash"))
    return kept.join(figures, key, "left").fillna({"doc_len": 0, "norm": 0.0})


def text_hash(text: str = "content") -> Column:
    """Tells whether a text has changed, case and spaces included."""
    return F.sha2(F.coalesce(text, F.lit("")), 256)


def corpus_row(documents: DataFrame, terms: DataFrame) -> DataFrame:
    """One row of corpus statistics from the per-document and per-term tables."""
    doc_part = documents.agg(
        F.count(F.lit(1)).cast("bigint").alias("document_count"),
        F.coalesce(F.sum("doc_len"), F.lit(0)).cast("bigint").alias("token_count"),
    ).withColumn("vocabulary_size", F.lit(None).cast("bigint"))
    vocab = terms.agg(F.count(F.lit(1)).cast("bigint").alias("vocabulary_size")).select(
        F.lit(None).cast("bigint").alias("document_count"), F.lit(None).cast("bigint").alias("token_count"), "vocabulary_size"
    )
    return (
        doc_part.unionByName(vocab)
        .agg(
            F.max("document_count").alias("document_count"),
            F.max("token_count").alias("token_count"),
            F.max("vocabulary_size").alias("vocabulary_size"),
        )
        .withColumn(
            "avg_doc_len",
            F.when(F.col("document_count") > 0, F.col("token_count") / F.col("document_count")).cast("double"),
        )
    )


def term_bucket() -> Column:
    """The folder that holds a term's postings."""
    return F.pmod(F.xxhash64("term"), F.lit(TERM_BUCKETS)).cast("int")


class KeywordIndex:
    """A keyword index written as Parquet below ``base``; later runs open it by its path.

    Parts: ``words``, the postings grouped by document, for searches of many
    questions; ``documents`` (display data, text hash, length and vector norm);
    ``postings``, the same postings grouped by term and category, in folders by
    term and sorted by it, so that a search of few questions reads only the
    folders of the words asked; ``terms`` (document frequency of each term and bounds of its weight)
    and ``corpus`` (one row of statistics).  Each part is written and read back
    before the next is derived from it, so nothing is tokenized twice.  A search
    reads no document text.
    """

    LAYOUT = 5  # goes up when the parts change, so that no search opens an index of another layout

    TERM_LISTS = "term string, category string, df int, best array<double>, doc_ids array<string>, tfs array<int>, doc_lens array<int>"

    def __init__(self, spark, base: str):
        self.spark = spark
        self.base = base.rstrip("/")

    def path(self, part: str) -> str:
        return f"{self.base}/{part}"

    @classmethod
    def build(cls, docs: DataFrame, base: str, key: str = "doc_id", text: str = "content") -> "KeywordIndex":
        """Tokenize ``docs`` and write a new index."""
        index = cls(docs.sparkSession, base)
        index._write_words(postings(docs, key, text, ["category"]))
        return index._write_rest(described(docs, document_figures(index.words, key), key, text))

    def refresh(self, docs: DataFrame, base: str, key: str = "doc_id", text: str = "content") -> "KeywordIndex":
        """Write the index of ``docs``, a newer state of the table, to ``base``.

        Texts are compared by hash with those indexed here, and only new and
        changed ones are tokenized.  Postings of all others are copied without a
        shuffle, with the document's present category.  Documents that are gone
        leave the index.  The result equals a newly built index; ``changes``
        below ``base`` lists the documents that differ.  ``docs`` must not hold
        a document twice.
        """
        new = KeywordIndex(self.spark, base)
        repeated = docs.groupBy(key).count().where("count > 1").first()
        if repeated:
            raise ValueError(f"document {repeated[key]!r} comes {repeated['count']} times")
        known = self.documents.groupBy(key).agg(
            F.count(F.lit(1)).alias("_n"), F.first("content_hash").alias("_hash"), F.first("category").alias("_category")
        )
        now = docs.select(key, F.lit(True).alias("_there"), text_hash(text).alias("_new_hash"), "category")
        change = (
            F.when(F.col("_there").isNull(), "gone")
            .when(F.coalesce((F.col("_n") > 1) | (F.col("_hash") != F.col("_new_hash")), F.lit(True)), "text")
            .when(~F.col("category").eqNullSafe(F.col("_category")), "category")
        )
        compared = known.join(now, key, "full_outer").select(key, change.alias("change"), F.col("category").alias("new_category"))
        compared.where("change is not null").write.mode("overwrite").parquet(new.path("changes"))
        changes = self.spark.read.parquet(new.path("changes"))

        changed = docs.join(changes.where("change = 'text'"), key, "left_semi")
        tokenized = postings(changed, key, text, ["category"])
        tokenized.write.mode("overwrite").parquet(new.path("tokenized"))
        tokenized = self.spark.read.schema(tokenized.schema).parquet(new.path("tokenized"))
        relabelled = F.when(F.col("change").isNotNull(), F.col("new_category")).otherwise(F.col("category"))
        kept = self.words.join(changes, key, "left").where("change is null or change = 'category'")
        new._write_words(kept.withColumn("category", relabelled).select(*tokenized.columns).unionByName(tokenized))

        replaced = changes.where("change <> 'category'").select(key)
        figures = self.documents.select(key, "doc_len", "norm").join(replaced, key, "left_anti")
        return new._write_rest(described(docs, figures.unionByName(document_figures(tokenized, key)), key, text))

    def _write_words(self, post: DataFrame) -> None:
        post.write.mode("overwrite").option("compression", "zstd").parquet(self.path("words"))

    def _write_rest(self, documents: DataFrame) -> "KeywordIndex":
        documents.write.mode("overwrite").parquet(self.path("documents"))
        self._write_postings(self.documents.agg(F.avg("doc_len")).first()[0] or 1.0)
        term_figures(self._term_lists).write.mode("overwrite").parquet(self.path("terms"))
        corpus_row(self.documents, self.terms).coalesce(1).write.mode("overwrite").parquet(self.path("corpus"))
        return self

    def _write_postings(self, average: float) -> None:
        """Deal the postings into the folders of their terms.

        Each task gathers the documents of a term and fills its own file in every
        folder; no posting is shuffled, and only the lists are sorted.
        """
        count = self.words.agg(F.sum(F.size("terms"))).first()[0] or 0
        few = self.words.coalesce(max(1, count // BLOCK_POSTINGS))  # a small table needs no more than a file in each folder
        lists = few.withColumn("_group", document_group()).mapInArrow(_turn_to_terms(average), self.TERM_LISTS)
        dealt = lists.withColumn("bucket", term_bucket()).sortWithinPartitions("bucket", "term")
        dealt.write.mode("overwrite").option("compression", "zstd").partitionBy("bucket").parquet(self.path("postings"))

    @property
    def words(self) -> DataFrame:
        schema = "doc_id string, category string, doc_len int, terms array<string>, tfs array<int>"
        return self.spark.read.schema(schema).parquet(self.path("words"))

    @property
    def postings(self) -> DataFrame:
        """One row for each document and term: ``(doc_id, term, tf, doc_len, category, bucket)``."""
        each = self._term_lists.select("term", "category", "bucket", F.explode(F.arrays_zip("doc_ids", "tfs", "doc_lens")).alias("_p"))
        found = [F.col("_p.doc_ids").alias("doc_id"), "term", F.col("_p.tfs").alias("tf"), F.col("_p.doc_lens").alias("doc_len")]
        return each.select(*found, "category", "bucket")

    @property
    def _term_lists(self) -> DataFrame:
        return self.spark.read.schema(f"{self.TERM_LISTS}, bucket int").parquet(self.path("postings"))

    def postings_of(self, terms: DataFrame) -> DataFrame:
        """Postings in the folders of ``terms(term)``."""
        asked = [r["bucket"] for r in terms.select(term_bucket().alias("bucket")).distinct().collect()]
        return self.postings.where(F.col("bucket").isin(asked)).drop("bucket")

    @property
    def documents(self) -> DataFrame:
        return self.spark.read.parquet(self.path("documents"))

    @property
    def terms(self) -> DataFrame:
        return self.spark.read.parquet(self.path("terms")).where("asked_in is null").select("term", "df")

    @property
    def corpus(self) -> DataFrame:
        return self.spark.read.parquet(self.path("corpus"))

    @property
    def bounds(self) -> DataFrame | None:
        """Bounds of each term's weight (see :func:`term_figures`), or None if the index has none."""
        return self.spark.read.parquet(self.path("terms")).drop("df")

    def stats(self) -> CorpusStats:
        r = self.corpus.first()
        return CorpusStats(int(r["document_count"]), int(r["token_count"]), r["avg_doc_len"])

    def bm25(self, requests: DataFrame, k: int = DEFAULT_K, **kw) -> DataFrame:
        return bm25_search(requests, self, k, **kw)

    def cosine(self, requests: DataFrame, k: int = DEFAULT_K, **kw) -> DataFrame:
        return cosine_search(requests, self, k, **kw)


def term_weight(avg_doc_len: float) -> Column:
    """What an occurrence of a term adds to a score, but for the term's rarity."""
    tf = F.col("tf").cast("double")
    norm = F.lit(BM25_K1) * (F.lit(1.0 - BM25_B) + F.lit(BM25_B) * F.col("doc_len").cast("double") / F.lit(avg_doc_len))
    return tf * F.lit(BM25_K1 + 1.0) / (tf + norm)


def occurrence_weight(tf: np.ndarray, doc_len: np.ndarray, avg_doc_len: float) -> np.ndarray:
    """The same as :func:`term_weight`, for arrays."""
    return tf * (BM25_K1 + 1.0) / (tf + BM25_K1 * (1.0 - BM25_B + BM25_B * doc_len / avg_doc_len))


def document_group() -> Column:
    """One of ``DEFAULT_K`` groups that documents are dealt into by hash."""
    return F.pmod(F.xxhash64("doc_id"), F.lit(DEFAULT_K)).cast("int")


def term_figures(lists: DataFrame) -> DataFrame:
    """Figures of each term, per category and for all (``asked_in`` NULL): ``(term, asked_in, df, highest, reached)``.

    ``df`` documents hold the term.  None gives it a weight above ``highest``,
    and at least ``DEFAULT_K`` give it ``reached`` or more (0 if that is not
    known).  For the latter, documents are dealt into ``DEFAULT_K`` groups by
    hash; the least of the groups' highest weights will do, which takes no sorting.
    """
    names = [f"_g{i}" for i in range(DEFAULT_K)]
    best = [F.max(F.col("best")[i]).alias(n) for i, n in enumerate(names)]
    own = lists.groupBy("term", F.col("category").alias("asked_in")).agg(F.sum("df").alias("df"), *best)
    both = F.array_distinct(F.array("asked_in", F.lit(None)))
    merged = own.withColumn("asked_in", F.explode(both)).groupBy("term", "asked_in")
    known = merged.agg(F.sum("df").alias("df"), *[F.max(n).alias(n) for n in names])
    return known.select("term", "asked_in", "df", F.greatest(*names).alias("highest"), F.least(*names).alias("reached"))


def _with_roles(qt: DataFrame, bounds: DataFrame) -> DataFrame:
    """Question terms with ``_needed``, the score that a hit must have, and ``_optional``.

    A document that holds only optional terms of a question cannot be among its
    best ``DEFAULT_K``: together they add less than the needed score.
    ``_extra`` is the most that a question's optional terms add.
    """
    same = (F.col("term") == F.col("_term")) & F.col("_qcat").eqNullSafe(F.col("asked_in"))
    known = qt.join(bounds.withColumnRenamed("term", "_term"), same)
    question = Window.partitionBy("_qkey")
    # Ranks compare rounded scores, so the margin is a unit of the last place.
    needed = F.max(F.col("_idf") * F.col("reached")).over(question) - F.lit(2 * 10.0**-SCORE_PLACES)
    upto = F.sum("_most").over(question.orderBy("_most", "term").rowsBetween(Window.unboundedPreceding, 0))
    roles = known.withColumn("_most", F.col("_idf") * F.col("highest")).withColumns({"_needed": needed, "_upto": upto}).withColumn("_optional", F.col("_upto") < F.col("_needed"))
    extra = F.coalesce(F.max(F.when(F.col("_optional"), F.col("_upto"))).over(question), F.lit(0.0))
    return roles.withColumn("_extra", extra).select("_qkey", "_qcat", "term", "_idf", "_needed", "_optional", "_extra")


def scored_documents(qt: DataFrame, index: KeywordIndex, weight: Column, key: str, category: str | None, bounds: DataFrame | None) -> DataFrame:
    """``(_qkey, key, score)`` of every document that can be among a question's best.

    With ``bounds``, documents are found through the terms that are not
    optional; the optional ones, which are the common words, are then looked up
    for those documents that can still reach the needed score.
    """
    terms, post = index.terms, index.postings_of(qt)
    total = F.sum(F.col("_idf") * weight).alias("score")
    if bounds is None:
        return _join_terms(qt, post, terms, key, category).groupBy("_qkey", key).agg(total)
    roles = _with_roles(qt, bounds)
    hits = _join_terms(roles.where("not _optional"), post, terms, key, category)
    found = hits.groupBy("_qkey", key).agg(total, F.first("_needed").alias("_needed"), F.first("_extra").alias("_extra"))
    found = found.where("score + _extra >= _needed").select("_qkey", key, "score")
    common = roles.where("_optional").select("_qkey", "term", "_idf")
    added = found.select("_qkey", key).join(common, "_qkey").join(post, ["term", key]).groupBy("_qkey", key).agg(total)
    return found.unionByName(added).groupBy("_qkey", key).agg(F.sum("score").alias("score"))


def _highest(score: np.ndarray, k: int) -> np.ndarray:
    """Places of the scores that can be among the ``k`` highest once they are rounded.

    The k-th highest of the tops of many parts is never above the k-th highest
    score, so that most scores are compared once only.
    """
    margin = 2 * 10.0**-SCORE_PLACES  # two units of the last place
    parts, near = 32 * k, np.arange(len(score))
    if len(score) >= parts:
        tops = score[: len(score) // parts * parts].reshape(parts, -1).max(axis=1)
        near = np.flatnonzero(score >= np.partition(tops, -k)[-k] - margin)
    if len(near) > k:
        near = near[score[near] >= np.partition(score[near], -k)[-k] - margin]
    near = near[score[near] > 0]
    if len(near) > 4 * k:  # of documents with the same score, the first k will do
        near = near[pd.Series(near).groupby(score[near]).cumcount().to_numpy() < k]
    return near


def _unpacked(questions: pa.Table) -> Iterator[tuple]:
    """The rows of a table; only a thousand at a time take the space of Python objects."""
    for part in questions.to_batches(max_chunksize=1000):
        yield from part.to_pandas().itertuples(index=False)


def _best_in_block(k: int, key: str, average: float | None) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Finds, for each question of a block, the documents of a block that can be among its ``k`` best.

    Scores are BM25 with the given average length, or cosines without one.
    """

    def best(docs: pa.Table, questions: pa.Table) -> pa.Table:
        found = [pa.schema([("_qkey", pa.string()), (key, pa.string()), ("score", pa.float64())]).empty_table()]
        if docs.num_rows and questions.num_rows:
            names, document = np.unique(docs[key].to_numpy(), return_inverse=True)
            terms = pc.split_pattern(docs["terms"].combine_chunks(), " ")
            row = np.repeat(np.arange(docs.num_rows), pc.list_value_length(terms).to_numpy())
            words = terms.flatten().dictionary_encode()
            tf = docs["tfs"].combine_chunks().flatten().to_numpy().astype(np.float64)
            if average is None:
                weight = tf / np.sqrt(np.bincount(document[row], tf * tf))[document[row]]
            else:
                weight = occurrence_weight(tf, docs["doc_len"].to_numpy()[row], average)
            order = np.argsort(words.indices.to_numpy(), kind="stable")
            term, row, weight = words.indices.to_numpy()[order], row[order], weight[order]
            del order, tf, terms  # as large as what is kept
            number = {t: i for i, t in enumerate(words.dictionary.to_pylist())}
            category = docs["category"].to_pandas().to_numpy()
            for wanted in questions["_qcat"].unique().to_pylist():
                asked = questions.filter(pc.is_null(questions["_qcat"]) if wanted is None else pc.equal(questions["_qcat"], wanted))
                fits = slice(None) if wanted is None else (category == wanted)[row]
                inside, at = np.unique(document[row[fits]], return_inverse=True)
                added, starts = weight[fits], np.searchsorted(term[fits], np.arange(len(number) + 1))
                common: dict[str, np.ndarray] = {}
                keys, hits, scores = [], [np.array([], object)], [np.array([])]
                for q in _unpacked(asked) if len(inside) else ():
                    score = np.zeros(len(inside))
                    for t, w in zip(q.terms, q.weights):
                        part = slice(starts[number[t]], starts[number[t] + 1]) if t in number else slice(0, 0)
                        if 8 * (part.stop - part.start) < len(inside):
                            np.add.at(score, at[part], added[part] * w)
                            continue
                        if t not in common:
                            common[t] = np.bincount(at[part], added[part], len(inside))
                        score += common[t] * w
                    near = _highest(score, k)
                    keys += [q.qkey] * len(near)
                    hits.append(names[inside[near]])
                    scores.append(score[near] / q.length)
                columns = [pa.array(keys, pa.string()), pa.array(np.concatenate(hits), pa.string()), pa.array(np.concatenate(scores))]
                found.append(pa.table(columns, schema=found[0].schema))
        return pa.concat_tables(found)

    return best


def best_by_block(qt: DataFrame, index: KeywordIndex, k: int, key: str, category: str | None, average: float | None) -> DataFrame | None:
    """``(_qkey, key, score)`` of the best documents in each block, or None for so few questions that a join will do.

    ``qt`` has a question's terms with their ``_weight`` and the question's ``_length``.
    """
    if index.words is None:
        return None
    sizes = qt.join(index.terms, "term").agg(F.sum("df").alias("joined"), F.count_distinct("_qkey").alias("questions")).first()
    if (sizes["joined"] or 0) <= JOINED_POSTINGS:
        return None
    n_docs = -(-index.terms.agg(F.sum("df")).first()[0] // BLOCK_POSTINGS)
    n_questions = -(-sizes["questions"] // BLOCK_QUESTIONS)

    def each(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    def block_of(name: str, n: int) -> Column:
        return F.pmod(F.xxhash64(name), F.lit(n)).cast("int")

    pairs = F.sort_array(F.collect_list(F.struct("term", "_weight")))
    asked = qt.groupBy("_qkey").agg(F.first("_qcat").alias("_qcat"), F.first("_length").alias("length"), pairs.alias("_p"))
    asked = asked.select(F.col("_qkey").alias("qkey"), "_qcat", "length", F.col("_p.term").alias("terms"), F.col("_p._weight").alias("weights"))
    questions = asked.withColumns({"_qb": block_of("qkey", n_questions), "_db": each(n_docs)})
    kept = index.words.where(F.col(key).isNotNull()).withColumn("category", F.col(category) if category else F.lit(None).cast("string"))
    # Terms hold no spaces; as one text they take a third of the space that an array does in a shuffle.
    docs = kept.withColumns({"terms": F.array_join("terms", " "), "_db": block_of(key, n_docs), "_qb": each(n_questions)})
    found = docs.groupBy("_db", "_qb").cogroup(questions.groupBy("_db", "_qb"))
    return found.applyInArrow(_best_in_block(k, key, average), f"_qkey string, {key} string, score double")


def bm25_search(
    requests: DataFrame,
    index: KeywordIndex,
    k: int = DEFAULT_K,
    request_key: str = "request_id",
    query_text: str = "query_text",
    request_category: str | None = "category",
    key: str = "doc_id",
    category: str | None = "category",
) -> DataFrame:
    """Top-``k`` documents per request by BM25 over the indexed text.

    Statistics (N, average length, document frequency) are those of the
    whole index, also when a category filter is given.  Returns
    ``(request_key, rank, key, score)``; ranks follow the score rounded to
    ``SCORE_PLACES`` descending, then the key ascending.
    """
    stats = index.stats()
    if not stats.document_count or not stats.avg_doc_len:
        return requests.sparkSession.createDataFrame([], f"{request_key} bigint, rank int, {key} string, score double")
    n = float(stats.document_count)
    idf = F.log(F.lit(1.0) + (F.lit(n) - F.col("df") + 0.5) / (F.col("df") + 0.5))
    keyed, qt = question_terms(requests, request_key, query_text, request_category)
    qt = qt.join(index.terms, "term", "inner").withColumn("_idf", idf).drop("df")
    weighed = qt.withColumns({"_weight": F.col("_idf"), "_length": F.lit(1.0)})
    scored = best_by_block(weighed, index, k, key, category, stats.avg_doc_len)
    if scored is None:
        bounds = index.bounds if k <= DEFAULT_K and category else None
        scored = scored_documents(qt, index, term_weight(stats.avg_doc_len), key, category, bounds).filter(F.col("score") > 0)
    top = top_n_per_group(scored, ["_qkey"], [F.round("score", SCORE_PLACES).desc(), F.col(key).asc()], k)
    return keyed.join(top, "_qkey", "inner").select(request_key, "rank", key, "score")


def cosine_search(
    requests: DataFrame,
    index: KeywordIndex,
    k: int = DEFAULT_K,
    request_key: str = "request_id",
    query_text: str = "query_text",
    request_category: str | None = "category",
    key: str = "doc_id",
    category: str | None = "category",
) -> DataFrame:
    """Top-``k`` documents per request by cosine of term-count vectors.

    The dot product is summed over shared terms only (the postings join);
    document norms are stored in the index.  Returns
    ``(request_key, rank, key, similarity)``.
    """
    cat = F.col(request_category) if request_category else F.lit(None).cast("string")
    toks = requests.select(request_key, cat.alias("_qcat"), tokens(query_text).alias("_t"))
    # Questions keyed by their full term multiset (counts matter for cosine).
    keyed = toks.withColumn(
        "_qkey",
        F.sha2(F.concat_ws("\u0001", F.array_join(F.array_sort("_t"), " "), F.coalesce(F.col("_qcat"), F.lit("\u0000"))), 256),
    )
    distinct_q = keyed.filter(F.size("_t") > 0).groupBy("_qkey").agg(F.first("_t").alias("_t"), F.first("_qcat").alias("_qcat"))
    q_tf = (
        distinct_q.select("_qkey", "_qcat", F.explode("_t").alias("term"))
        .groupBy("_qkey", "_qcat", "term")
        .agg(F.count(F.lit(1)).cast("double").alias("_qtf"))
    )
    q_norm = q_tf.groupBy("_qkey").agg(F.sqrt(F.sum(F.col("_qtf") * F.col("_qtf"))).alias("_qn"))
    weighed = q_tf.join(q_norm, "_qkey").withColumns({"_weight": F.col("_qtf"), "_length": F.col("_qn")})
    sims = best_by_block(weighed, index, k, key, category, None)
    if sims is None:
        hits = _join_terms(q_tf, index.postings_of(q_tf), index.terms, key, category)
        dots = hits.groupBy("_qkey", key).agg(F.sum(F.col("_qtf") * F.col("tf")).alias("_dot"))
        doc_norm = index.documents.select(key, F.col("norm").alias("_dn"))
        score = (F.col("_dot") / (F.col("_dn") * F.col("_qn"))).alias("score")
        sims = dots.join(doc_norm, key).join(q_norm, "_qkey").select("_qkey", key, score)
    sims = sims.withColumnRenamed("score", "similarity").filter(F.col("similarity") > 0)
    top = top_n_per_group(sims, ["_qkey"], [F.round("similarity", SCORE_PLACES).desc(), F.col(key).asc()], k)
    return keyed.select(request_key, "_qkey").join(top, "_qkey", "inner").select(request_key, "rank", key, "similarity")
