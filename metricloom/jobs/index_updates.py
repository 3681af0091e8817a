"""Jobs that keep a stored keyword index and search it without reading a document text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metricloom.jobs.knowledge import build_index, keyword_answers, keyword_answers_sql, postings_sql, saved_index
from metricloom.operators import kb, search
from metricloom.runtime import fresh_dir
from metricloom.sources.catalog import read_table

# The table after all valid changes, as the common table expression ``applied``.
APPLIED_SQL = """
c AS (SELECT DISTINCT ON (change_id) * FROM kb_article_changes),
v AS (SELECT * FROM c WHERE doc_id IS NOT NULL AND title IS NOT NULL AND content IS NOT NULL AND category IS NOT NULL
      AND last_updated IS NOT NULL AND length(doc_id) <= 100 AND length(title) <= 500 AND length(category) <= 100),
cand AS (
  SELECT doc_id, title, content, category, last_updated, 0 AS is_change, -1 AS change_id FROM kb_articles
  UNION ALL SELECT doc_id, title, content, category, last_updated, 1, change_id FROM v),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY doc_id ORDER BY last_updated DESC NULLS LAST, is_change DESC, change_id DESC) AS rn
  FROM cand),
applied AS (SELECT doc_id, title, content, category, last_updated FROM ranked WHERE rn = 1)"""


def loaded_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The knowledge base after all delivered versions, written once and read back."""
    new = kb.applied(read_table(spark, tables_dir, "kb_articles"), read_table(spark, tables_dir, "kb_article_changes"))
    path = f"{fresh_dir(spark, 'kb_loaded')}/kb_articles"
    new.write.option("compression", "zstd").parquet(path)
    return spark.read.parquet(path)


def kb_search_index_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bring the index of the stored table up to the newer one; only changed texts are tokenized."""
    new = build_index(spark, tables_dir).refresh(loaded_table(spark, tables_dir), fresh_dir(spark, "kb_index"))
    return new.postings.select("doc_id", "term", "tf", "doc_len")


KB_SEARCH_INDEX_REFRESH_SQL = f"WITH {APPLIED_SQL}\n" + postings_sql("applied").strip()


def kb_search_saved_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Answer all search requests from an index that is opened by its path alone."""
    path = build_index(spark, tables_dir).base
    return keyword_answers(read_table(spark, tables_dir, "search_requests"), search.KeywordIndex(spark, path))


KB_SEARCH_SAVED_INDEX_SQL = keyword_answers_sql("kb_articles")


def changed_answers(before: DataFrame, after: DataFrame) -> DataFrame:
    """Documents whose rank for a request differs between two sets of answers; NULL where it has none."""
    old = before.select("request_id", "doc_id", F.col("rank").alias("old_rank"))
    new = after.select("request_id", "doc_id", F.col("rank").alias("new_rank"))
    return old.join(new, ["request_id", "doc_id"], "full_outer").where("not (old_rank <=> new_rank)")


def kb_release_answer_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Answers that a load of the delivered versions would change, before it goes live.

    All requests are answered from the stored index and from a copy of it
    brought up to the new table.  A document that comes twice in the new table
    stops the load.
    """
    stored = saved_index(spark, tables_dir)
    new = stored.refresh(loaded_table(spark, tables_dir), fresh_dir(spark, "kb_index"))
    requests = read_table(spark, tables_dir, "search_requests")
    return changed_answers(stored.bm25(requests), new.bm25(requests))


KB_RELEASE_ANSWER_CHANGES_SQL = f"""
WITH {APPLIED_SQL},
o AS ({keyword_answers_sql("kb_articles")}),
n AS ({keyword_answers_sql("applied")})
SELECT COALESCE(o.request_id, n.request_id) AS request_id, COALESCE(o.doc_id, n.doc_id) AS doc_id,
       o.rank AS old_rank, n.rank AS new_rank
FROM o FULL OUTER JOIN n ON o.request_id = n.request_id AND o.doc_id = n.doc_id
WHERE o.rank IS DISTINCT FROM n.rank
"""
