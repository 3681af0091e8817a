"""Semantic search, metrics with document context, and the model's general queries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from metricloom.jobs._sql import DISC, NET, money_sql
from metricloom.jobs.index_updates import loaded_table
from metricloom.jobs.knowledge import keyword_answers, saved_index
from metricloom.operators.embed import HashingEmbedder, nearest
from metricloom.operators.search import KeywordIndex, text_hash
from metricloom.plans.sales import order_date_range, sales_model
from metricloom.runtime import fresh_dir
from metricloom.sources.catalog import read_table

DEFAULT_EMBEDDER = HashingEmbedder(256)


def embed_documents(docs: DataFrame, embedder=DEFAULT_EMBEDDER) -> DataFrame:
    """``(doc_id, title, category, last_updated, content_hash, embedding)`` of the documents' content."""
    cols = docs.select("doc_id", "title", "category", "last_updated", text_hash().alias("content_hash"), "content")
    return embedder.embed(cols, "content", "embedding", "doc_id").drop("content")


def write_semantic_index(docs: DataFrame, path: str, embedder=DEFAULT_EMBEDDER) -> DataFrame:
    """Embed ``docs`` once, write the semantic index to ``path`` and read it back."""
    embed_documents(docs, embedder).write.parquet(path)
    return docs.sparkSession.read.parquet(path)


def refresh_semantic_index(index: DataFrame, docs: DataFrame, path: str, embedder=DEFAULT_EMBEDDER) -> DataFrame:
    """Write the semantic index of ``docs``, a newer state of the table, to ``path`` and read it back.

    Vectors of texts that ``index`` holds for the same document are copied; the
    model sees only new and changed texts, which ``embedded_now`` marks.
    Documents that are gone leave the index.
    """
    same = ["doc_id", "content_hash"]
    known = index.select(*same, "embedding").dropDuplicates(same)
    hashed = docs.withColumn("content_hash", text_hash())
    kept = hashed.select("doc_id", "title", "category", "last_updated", "content_hash").join(known, same)
    new = embed_documents(hashed.join(known.select(same), same, "left_anti"), embedder)
    both = kept.withColumn("embedded_now", F.lit(False)).unionByName(new.withColumn("embedded_now", F.lit(True)))
    both.write.parquet(path)
    return docs.sparkSession.read.parquet(path)


def kb_semantic_index_refresh(spark: SparkSession, tables_dir: str, embedder=DEFAULT_EMBEDDER) -> DataFrame:
    """Bring the stored semantic index up to the table after all delivered versions."""
    root = fresh_dir(spark, "semantic_index")
    stored = write_semantic_index(read_table(spark, tables_dir, "kb_articles"), f"{root}/stored", embedder)
    new = refresh_semantic_index(stored, loaded_table(spark, tables_dir), f"{root}/refreshed", embedder)
    return new.select("doc_id", "title", "category", "last_updated", "embedding", "embedded_now")


def kb_embed_documents(spark: SparkSession, tables_dir: str, embedder=DEFAULT_EMBEDDER) -> DataFrame:
    """Embed every document's content and write the semantic index.

    The index (vectors with doc_id, title, category and last_updated) is
    written as a new folder and read back.
    """
    path = f"{fresh_dir(spark, 'semantic_index')}/vectors"
    return write_semantic_index(read_table(spark, tables_dir, "kb_articles"), path, embedder).select("doc_id", "embedding")


def semantic_answers(requests: DataFrame, index: DataFrame, embedder=DEFAULT_EMBEDDER, k: int = 5) -> DataFrame:
    """At most ``k`` documents per request by embedding similarity, with the category filter.

    Questions with the same text and filter are embedded and ranked once;
    blank questions get no rows.
    """
    asked = requests.filter(F.col("query_text").rlike(r"\S")).withColumn(
        "_qkey", F.sha2(F.concat_ws("\u0001", F.col("query_text"), F.coalesce(F.col("category"), F.lit("\u0000"))), 256)
    )
    distinct_q = asked.groupBy("_qkey").agg(F.first("query_text").alias("query_text"), F.first("category").alias("_qcat"))
    qvec = embedder.embed(distinct_q, "query_text", "_qvec", "_qkey").select("_qkey", "_qcat", "_qvec")
    top = nearest(qvec, index, k)
    return (
        asked.select("request_id", "_qkey")
        .join(top, "_qkey")
        .join(index.select("doc_id", "title"), "doc_id")
        .select("request_id", "rank", "doc_id", "title", "score")
    )


def kb_semantic_search(spark: SparkSession, tables_dir: str, embedder=DEFAULT_EMBEDDER) -> DataFrame:
    """Five documents per search request ranked by embedding similarity.

    The documents are embedded once into a written semantic index, which the
    scoring pass and the title lookup then read.
    """
    path = f"{fresh_dir(spark, 'semantic_index')}/vectors"
    index = write_semantic_index(read_table(spark, tables_dir, "kb_articles"), path, embedder)
    requests = read_table(spark, tables_dir, "search_requests")
    return semantic_answers(requests, index, embedder)


def row_question(figures: DataFrame) -> Column:
    """A question about a row of figures, made of its values.

    Text columns ask by their value.  Numbers ask by the words of their column's
    name, unless they are NULL or 0: there is then nothing to explain.
    """
    asked = []
    for name, kind in figures.dtypes:
        value = F.col(name)
        asked.append(value if kind == "string" else F.when(value != 0, F.lit(name.replace("_", " "))))
    return F.concat_ws(" ", *asked)


def with_context(figures: DataFrame, index: KeywordIndex, k: int = 3) -> DataFrame:
    """Each row of ``figures`` with the ``k`` documents most relevant to it: ``rank, doc_id, title, score``.

    Rows without a relevant document keep NULLs; equal rows share their documents.
    """
    keyed = figures.withColumn("request_id", F.xxhash64(row_question(figures)))
    questions = figures.select(row_question(figures).alias("query_text")).distinct()
    questions = questions.select(F.xxhash64("query_text").alias("request_id"), "query_text", F.lit(None).cast("string").alias("category"))
    return keyed.join(keyword_answers(questions, index, k), "request_id", "left").drop("request_id")


def metrics_with_context(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    """A mixed question: revenue and discount by region, each row with its relevant documents."""
    figures = sales_model(spark, tables_dir).query(["total_revenue", "total_discount"], ["region_name"])
    return with_context(figures, saved_index(spark, tables_dir), k)


def semantic_metric_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The model's general query: three metrics of three tables by region and segment.

    Orders placed from 2023 on; revenue, order count and customer count are
    each aggregated at their own grain and combined, largest revenue first.
    """
    model = sales_model(spark, tables_dir)
    return model.query(
        ["total_revenue", "order_count", "customer_count"],
        ["region_name", "market_segment"],
        where=order_date_range("2023-01-01", None),
        order_by=[F.col("total_revenue").desc_nulls_last(), "region_name", "market_segment"],
    )


# Each metric at its own grain: revenue over the lines of orders in range,
# orders in range, and customers with at least one order in range.
SEMANTIC_METRIC_QUERY_SQL = f"""
WITH o AS (SELECT * FROM order_headers WHERE o_orderdate >= DATE '2023-01-01'),
place AS (
  SELECT c.c_custkey, c.c_mktsegment AS market_segment, r.r_name AS region_name
  FROM customers c LEFT JOIN geo_nations n ON c.c_nationkey = n.n_nationkey
  LEFT JOIN geo_regions r ON n.n_regionkey = r.r_regionkey),
rev AS (
  SELECT p.region_name, p.market_segment, SUM({NET}) AS v
  FROM line_items l JOIN o ON l.l_orderkey = o.o_orderkey LEFT JOIN place p ON o.o_custkey = p.c_custkey
  GROUP BY 1, 2),
ord AS (
  SELECT p.region_name, p.market_segment, COUNT(o.o_orderkey) AS v
  FROM o LEFT JOIN place p ON o.o_custkey = p.c_custkey GROUP BY 1, 2),
cus AS (
  SELECT p.region_name, p.market_segment, COUNT(p.c_custkey) AS v
  FROM place p WHERE p.c_custkey IN (SELECT o_custkey FROM o) GROUP BY 1, 2),
dims AS (SELECT region_name, market_segment FROM rev UNION SELECT region_name, market_segment FROM ord
         UNION SELECT region_name, market_segment FROM cus)
SELECT d.region_name, d.market_segment, {money_sql('rev.v')} AS total_revenue,
       COALESCE(ord.v, 0) AS order_count, COALESCE(cus.v, 0) AS customer_count
FROM dims d
LEFT JOIN rev ON rev.region_name IS NOT DISTINCT FROM d.region_name AND rev.market_segment IS NOT DISTINCT FROM d.market_segment
LEFT JOIN ord ON ord.region_name IS NOT DISTINCT FROM d.region_name AND ord.market_segment IS NOT DISTINCT FROM d.market_segment
LEFT JOIN cus ON cus.region_name IS NOT DISTINCT FROM d.region_name AND cus.market_segment IS NOT DISTINCT FROM d.market_segment
ORDER BY total_revenue DESC NULLS LAST, d.region_name NULLS FIRST, d.market_segment NULLS FIRST
"""


def top_n_by_dimension(spark: SparkSession, tables_dir: str, metric: str = "total_discount", dimension: str = "customer_name", n: int = 10) -> DataFrame:
    """The top values of a dimension by a metric, ten unless told otherwise.

    Rows that do not reach the dimension are left out, as in the approved
    top-customers query.
    """
    return sales_model(spark, tables_dir).top(metric, [dimension], n, how="inner")


# The default call: customer names by discount given, lines reaching a customer only.
TOP_N_BY_DIMENSION_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY v DESC NULLS LAST, customer_name) AS INTEGER) AS rank,
       customer_name, {money_sql('v')} AS total_discount FROM (
  SELECT c.c_name AS customer_name, SUM({DISC}) AS v
  FROM line_items l JOIN order_headers o ON l.l_orderkey = o.o_orderkey JOIN customers c ON o.o_custkey = c.c_custkey
  GROUP BY 1) t
ORDER BY rank LIMIT 10
"""
