"""Text embeddings and exact nearest-neighbour search over them.

Embedders turn a text column into an ``array<float>`` column:

* :class:`HashingEmbedder` (the default) hashes tokens into signed buckets
  and L2-normalises them (feature hashing, Weinberger et al., 2009).  It is
  built from Spark expressions only and measures word overlap, not meaning.
* :class:`PandasEmbedder` wraps a caller's model (any function from a list
  of texts to a matrix) in an iterator ``pandas_udf``, so the model is
  loaded once per Python worker and fed Arrow batches.

:func:`nearest` ranks documents for each question by cosine similarity.
Documents are first compared by short codes, a byte for each component, whose
distance from the vector is known.  Questions and codes are dealt into blocks of
bounded size; a task compares one block of each by matrix products and keeps
the documents that can be among a question's ``k`` best, given that distance.
Only these are scored exactly.  Full document vectors are not copied for each
block of questions, and no vector passes through the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from metricloom.functions.text import tokens
from metricloom.operators.topn import top_n_per_group

BLOCK_ROWS = 4_000  # questions, and documents, that one task compares
SCORED_AT_ONCE = 256  # questions of a block in one matrix of scores
SCORE_PLACES = 6
MARGIN = 2 * 10.0**-SCORE_PLACES  # ranks compare rounded scores


@dataclass(frozen=True)
class HashingEmbedder:
    """Signed feature hashing of tokens into ``dim`` buckets, L2-normalised."""

    dim: int = 256

    def embed(self, df: DataFrame, text: str, out: str = "embedding", key: str = "doc_id") -> DataFrame:
        """``df`` with ``out`` added; rows whose text has no token get a zero vector."""
        h = F.md5(F.col("term"))
        bucket = F.pmod(F.conv(F.substring(h, 1, 8), 16, 10).cast("bigint"), F.lit(self.dim)).cast("int")
        sign = F.when(F.conv(F.substring(h, 9, 1), 16, 10).cast("int") < 8, F.lit(1.0)).otherwise(F.lit(-1.0))
        terms = df.select(key, text).repartition(key).select(key, F.explode(tokens(text)).alias("term"))
        per_bucket = terms.groupBy(key, bucket.alias("_b")).agg(F.sum(sign).alias("_v"))
        per_key = per_bucket.groupBy(key).agg(
            F.map_from_entries(F.collect_list(F.struct("_b", "_v"))).alias("_m"),
            F.sqrt(F.sum(F.col("_v") * F.col("_v"))).alias("_n"),
        )
        scale = F.when(F.col("_n") > 0, F.col("_n")).otherwise(F.lit(1.0))
        vec = per_key.select(
            key,
            F.transform(
                F.sequence(F.lit(0), F.lit(self.dim - 1)),
                lambda i: (F.coalesce(F.try_element_at(F.col("_m"), i), F.lit(0.0)) / scale).cast("float"),
            ).alias(out),
        )
        zero = F.array_repeat(F.lit(0.0).cast("float"), self.dim)
        return df.join(vec, key, "left").withColumn(out, F.coalesce(F.col(out), zero))


@dataclass(frozen=True)
class PandasEmbedder:
    """A caller's embedding model applied in Arrow batches.

    ``load`` is called once per Python worker and returns a function from a
    list of texts to an ``(n, dim)`` array.
    """

    load: Callable[[], Callable[[list[str]], np.ndarray]]
    dim: int

    def embed(self, df: DataFrame, text: str, out: str = "embedding", key: str = "doc_id") -> DataFrame:
        load = self.load

        @F.pandas_udf(T.ArrayType(T.FloatType()))
        def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            model = load()
            for s in batches:
                vecs = np.asarray(model(s.fillna("").tolist()), dtype=np.float32)
                yield pd.Series(list(vecs))

        return df.withColumn(out, run(F.col(text)))


def _unit_rows(vectors: pd.Series) -> np.ndarray:
    m = np.stack(vectors.to_numpy()).astype(np.float64)
    return m / np.linalg.norm(m, axis=1, keepdims=True)


CODE = T.StructType().add("code", T.BinaryType()).add("step", T.DoubleType()).add("error", T.DoubleType())


@F.pandas_udf(CODE)
def _coded(vectors: pd.Series) -> pd.DataFrame:
    """Vectors, scaled to length one, as whole steps of a byte each, and how far off that is."""
    unit = _unit_rows(vectors)
    step = np.abs(unit).max(axis=1, keepdims=True) / 127
    codes = np.rint(unit / step)
    off = np.linalg.norm(unit - codes * step, axis=1)
    return pd.DataFrame({"code": [c.tobytes() for c in codes.astype(np.int8)], "step": step[:, 0], "error": off})


@F.pandas_udf(T.DoubleType())
def _cosine(a: pd.Series, b: pd.Series) -> pd.Series:
    return pd.Series((_unit_rows(a) * _unit_rows(b)).sum(axis=1))


def _compare_block(k: int, key: str):
    """Finds, for each question of a block, the documents of a block that can be among its ``k`` best."""

    def compare(docs: pd.DataFrame, questions: pd.DataFrame) -> pd.DataFrame:
        found = [pd.DataFrame({"_qkey": [], key: [], "same": [], "low": [], "high": []})]
        if len(docs) and len(questions):
            docs = docs.sort_values(key, na_position="first")
            codes = np.frombuffer(b"".join(docs["code"]), np.int8).reshape(len(docs), -1) * docs["step"].to_numpy()[:, None]
            names, error, same = docs[key].to_numpy(), docs["error"].to_numpy(), docs["same"].to_numpy()
            category = pd.factorize(pd.concat([docs["_dcat"], questions["_qcat"]]))[0]  # -1 for NULL
            unit = _unit_rows(questions["_qvec"])
            for start in range(0, len(unit), SCORED_AT_ONCE):
                scores = unit[start : start + SCORED_AT_ONCE] @ codes.T
                for i, score in enumerate(scores, start):
                    wanted = category[len(docs) + i]
                    fits = np.arange(len(docs)) if wanted < 0 else np.flatnonzero(category[: len(docs)] == wanted)
                    low = (score - error)[fits]
                    least = np.partition(low, -k)[-k] if len(low) > k else -np.inf
                    near = fits[(score + error)[fits] >= least - MARGIN]
                    # Of documents with the same vector, the first k by key will do.
                    near = near[pd.Series(same[near]).groupby(same[near]).cumcount().to_numpy() < k] if len(near) > k else near
                    bounds = {"low": (score - error)[near], "high": (score + error)[near]}
                    found.append(pd.DataFrame({"_qkey": questions["_qkey"].iloc[i], key: names[near], "same": same[near], **bounds}))
        return pd.concat(found[1:] or found)

    return compare


def nearest(
    questions: DataFrame,
    docs: DataFrame,
    k: int = 5,
    key: str = "doc_id",
    vec: str = "embedding",
    category: str | None = "category",
) -> DataFrame:
    """Top-``k`` documents by cosine for each distinct question.

    ``questions`` has ``_qkey`` (unique), ``_qcat`` (a category filter or
    NULL) and ``_qvec``; ``docs`` has ``key``, ``vec`` and ``category``.
    Returns ``(_qkey, rank, key, score)``; ranks follow the score rounded to
    six places, then the key.  Zero vectors take no part on either side.
    """

    def blocks(df: DataFrame) -> int:
        return max(1, -(-df.count() // BLOCK_ROWS))

    def each(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    def block_of(name: str, n: int) -> Column:
        return F.pmod(F.xxhash64(name), F.lit(n)).cast("int")

    n_docs, n_questions = blocks(docs), blocks(questions)
    nonzero = lambda x: x != 0
    dcat = F.col(category) if category else F.lit(None).cast("string")
    usable, asked = docs.filter(F.exists(vec, nonzero)), questions.filter(F.exists("_qvec", nonzero))
    coded = usable.select(key, dcat.alias("_dcat"), F.xxhash64(vec).alias("same"), _coded(F.col(vec)).alias("c"))
    d = coded.select(block_of(key, n_docs).alias("_db"), key, "_dcat", "same", "c.*").withColumn("_qb", each(n_questions))
    q = asked.select(each(n_docs).alias("_db"), block_of("_qkey", n_questions).alias("_qb"), "_qkey", "_qcat", "_qvec")
    schema = T.StructType(
        [
            T.StructField("_qkey", T.StringType()),
            T.StructField(key, docs.schema[key].dataType),
            T.StructField("same", T.LongType()),
            T.StructField("low", T.DoubleType()),
            T.StructField("high", T.DoubleType()),
        ]
    )
    near = d.groupBy("_db", "_qb").cogroup(q.groupBy("_db", "_qb")).applyInPandas(_compare_block(k, key), schema)
    # A document stays if it can reach the k-th highest score that is certain.
    place = F.row_number().over(Window.partitionBy("_qkey").orderBy(F.desc("low")))
    least = F.max(F.when(F.col("_place") == k, F.col("low"))).over(Window.partitionBy("_qkey"))
    near = near.withColumn("_place", place).withColumn("_least", least).where(F.col("_least").isNull() | (F.col("high") >= F.col("_least") - MARGIN))
    vectors = usable.select(key, F.xxhash64(vec).alias("same"), dcat.alias("_dcat"), vec)
    exact = near.select("_qkey", key, "same").distinct().join(vectors, [key, "same"]).join(asked, "_qkey")
    scored = exact.where("_qcat is null or _dcat = _qcat").select("_qkey", key, _cosine(vec, "_qvec").alias("score"))
    order = [F.round("score", SCORE_PLACES).desc(), F.col(key).asc()]
    return top_n_per_group(scored, ["_qkey"], order, k).select("_qkey", "rank", key, "score")
