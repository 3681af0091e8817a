"""Knowledge-base jobs: validation, loads, previews, the keyword index and search.

The knowledge base is a table of documents (``doc_id``, ``title``,
``content``, ``category``, ``last_updated``) searched over ``content`` with
an optional ``category`` filter, five hits per question.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metricloom.operators import checks, kb, search
from metricloom.operators import policies as rules
from metricloom.operators.tables import latest_per_key, local_time, merge_preview, upsert
from metricloom.runtime import file_state, fresh_dir, path_exists, publish, work_dir
from metricloom.sources.catalog import KB_ARTICLES, read_table, table_path
from metricloom.sources.snapshots import SnapshotTable

LOAD_TIME = dt.datetime(2024, 10, 1)
TARGET_LAG = dt.timedelta(hours=1)

_TOKENS_SQL = r"regexp_extract_all(lower({x}), '[\p{{L}}\p{{N}}]+')"


def _tok(x: str) -> str:
    return _TOKENS_SQL.format(x=x)


# ------------------------------------------------------------ validation
def kb_constraint_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored table against its declaration: required columns, lengths, unique key."""
    articles = read_table(spark, tables_dir, "kb_articles")
    return checks.constraint_violations(articles, KB_ARTICLES, ["doc_id"]).distinct()


KB_CONSTRAINT_VIOLATIONS_SQL = """
SELECT DISTINCT doc_id, rule FROM (
  SELECT doc_id, 'null_doc_id' AS rule FROM kb_articles WHERE doc_id IS NULL
  UNION ALL SELECT doc_id, 'null_title' FROM kb_articles WHERE title IS NULL
  UNION ALL SELECT doc_id, 'null_content' FROM kb_articles WHERE content IS NULL
  UNION ALL SELECT doc_id, 'null_category' FROM kb_articles WHERE category IS NULL
  UNION ALL SELECT doc_id, 'long_doc_id' FROM kb_articles WHERE length(doc_id) > 100
  UNION ALL SELECT doc_id, 'long_title' FROM kb_articles WHERE length(title) > 500
  UNION ALL SELECT doc_id, 'long_category' FROM kb_articles WHERE length(category) > 100
  UNION ALL SELECT doc_id, 'duplicate_key' FROM kb_articles WHERE doc_id IN (
    SELECT doc_id FROM kb_articles WHERE doc_id IS NOT NULL GROUP BY doc_id HAVING COUNT(*) > 1)) t
"""


def kb_batch_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every rule broken by a delivered document version, for quarantine."""
    return kb.batch_violations(read_table(spark, tables_dir, "kb_article_changes"))


_CHANGES_ONCE = "(SELECT DISTINCT ON (change_id) * FROM kb_article_changes)"

KB_BATCH_VALIDATION_SQL = f"""
WITH c AS {_CHANGES_ONCE}
SELECT DISTINCT change_id, batch_id, doc_id, rule FROM (
  SELECT *, 'null_doc_id' AS rule FROM c WHERE doc_id IS NULL
  UNION ALL SELECT *, 'null_title' FROM c WHERE title IS NULL
  UNION ALL SELECT *, 'null_content' FROM c WHERE content IS NULL
  UNION ALL SELECT *, 'null_category' FROM c WHERE category IS NULL
  UNION ALL SELECT *, 'long_doc_id' FROM c WHERE length(doc_id) > 100
  UNION ALL SELECT *, 'long_title' FROM c WHERE length(title) > 500
  UNION ALL SELECT *, 'long_category' FROM c WHERE length(category) > 100
  UNION ALL SELECT c.*, 'duplicate_key' FROM c WHERE EXISTS (
    SELECT 1 FROM c d WHERE d.batch_id = c.batch_id AND d.doc_id = c.doc_id AND d.change_id <> c.change_id)) t
"""


# ------------------------------------------------------------ loading
def kb_merge_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Label every document key as insert, update, unchanged or target_only before a load."""
    changes = read_table(spark, tables_dir, "kb_article_changes").filter(F.col("doc_id").isNotNull())
    source = latest_per_key(changes, ["doc_id"], [F.col("batch_id"), F.col("change_id")], list(kb.KB_VALUES))
    target = read_table(spark, tables_dir, "kb_articles")
    return merge_preview(target, source, ["doc_id"], list(kb.KB_VALUES))


KB_MERGE_PREVIEW_SQL = """
WITH s AS (
  SELECT doc_id, arg_max(title, (batch_id, change_id)) AS title, arg_max(content, (batch_id, change_id)) AS content,
         arg_max(category, (batch_id, change_id)) AS category
  FROM kb_article_changes WHERE doc_id IS NOT NULL GROUP BY doc_id)
SELECT COALESCE(t.doc_id, s.doc_id) AS doc_id,
       CASE WHEN t.doc_id IS NULL THEN 'insert' WHEN s.doc_id IS NULL THEN 'target_only'
            WHEN t.title IS NOT DISTINCT FROM s.title AND t.content IS NOT DISTINCT FROM s.content
                 AND t.category IS NOT DISTINCT FROM s.category THEN 'unchanged'
            ELSE 'update' END AS action
FROM kb_articles t FULL OUTER JOIN s ON t.doc_id = s.doc_id
"""


def kb_seed_upsert(spark: SparkSession, tables_dir: str, now: dt.datetime = LOAD_TIME) -> DataFrame:
    """Validate delivered batches and merge the valid ones into the table.

    Rejected batches are written to a quarantine folder with their reasons;
    accepted batches apply in ascending batch order (the highest batch that
    holds a doc_id wins) and touched rows get ``last_updated = now``.  The
    merged table is written as a new snapshot; when every batch fails the
    target is returned unchanged and no snapshot is written.
    """
    target = read_table(spark, tables_dir, "kb_articles")
    changes = read_table(spark, tables_dir, "kb_article_changes")
    latest, rejected = kb.valid_batches_latest(changes)
    out = fresh_dir(spark, "kb_load")
    rejected.write.parquet(f"{out}/quarantine")
    # Stage the accepted versions once: the emptiness check and the merge
    # both read the written copy instead of re-running the validation.
    latest.write.parquet(f"{out}/accepted")
    latest = spark.read.parquet(f"{out}/accepted")
    if latest.limit(1).count() == 0:
        return target
    merged = upsert(target, latest, ["doc_id"], list(kb.KB_VALUES), "last_updated", now)
    table = SnapshotTable(spark, f"{out}/kb_articles")
    table.write(merged)
    return table.read()


_VALID_LATEST_SQL = f"""
c AS {_CHANGES_ONCE},
bad AS (
  SELECT batch_id FROM c WHERE doc_id IS NULL OR title IS NULL OR content IS NULL OR category IS NULL
     OR length(doc_id) > 100 OR length(title) > 500 OR length(category) > 100
  UNION SELECT batch_id FROM c WHERE doc_id IS NOT NULL GROUP BY batch_id, doc_id HAVING COUNT(*) > 1),
v AS (SELECT * FROM c WHERE batch_id NOT IN (SELECT batch_id FROM bad)),
l AS (SELECT doc_id, arg_max(title, batch_id) AS title, arg_max(content, batch_id) AS content,
             arg_max(category, batch_id) AS category FROM v GROUP BY doc_id)"""

KB_SEED_UPSERT_SQL = f"""
WITH {_VALID_LATEST_SQL}
SELECT COALESCE(a.doc_id, l.doc_id) AS doc_id,
       CASE WHEN l.doc_id IS NOT NULL THEN l.title ELSE a.title END AS title,
       CASE WHEN l.doc_id IS NOT NULL THEN l.content ELSE a.content END AS content,
       CASE WHEN l.doc_id IS NOT NULL THEN l.category ELSE a.category END AS category,
       CASE WHEN l.doc_id IS NOT NULL THEN TIMESTAMP '{LOAD_TIME:%Y-%m-%d %H:%M:%S}' ELSE a.last_updated END AS last_updated
FROM kb_articles a FULL OUTER JOIN l ON a.doc_id = l.doc_id
"""

def _listed(values: dict) -> str:
    """``{"a": Decimal("0.1"), "b": ("x", "y")}`` as ``a: 10%; b: x, y``."""
    show = lambda v: ", ".join(v) if isinstance(v, tuple) else f"{v:.0%}" if isinstance(v, Decimal) else str(v)
    return "; ".join(f"{k}: {show(v)}" for k, v in values.items())


# The policy documents of the seed load, (doc_id, title, category, text), stated from the rules that the jobs apply.
SEED_DOCUMENTS = (
    (
        "doc-001",
        "Ship deadlines",
        "Operations",
        "Business days until an order must ship. "
        + _listed({", ".join(rules.PRIORITY_LEVELS): rules.PRIORITY_DEADLINE_DAYS, "others": rules.STANDARD_DEADLINE_DAYS}),
    ),
    ("doc-002", "Discount caps by tier", "Sales Policy", "Highest discount per line. " + _listed(rules.TIER_DISCOUNT_CAPS)),
    (
        "doc-003",
        "Discount approvers",
        "Finance Policy",
        "Who signs an order's discount, by highest rate. "
        + _listed({role: rate for rate, role in rules.APPROVAL_BANDS} | {rules.TOP_APPROVER: "any"}),
    ),
    ("doc-004", "Restocking fee", "Operations", _listed({"Fee on returned goods": rules.RESTOCKING_FEE_RATE})),
    ("doc-005", "Focus segments", "Strategy", "Market segments in focus by region. " + _listed(rules.REGIONAL_FOCUS)),
    (
        "doc-006",
        "Carriers",
        "Operations",
        "Carrier by order priority. "
        + _listed(rules.CARRIER_BY_PRIORITY | {"others": rules.DEFAULT_CARRIER, "signature above": rules.SIGNATURE_ABOVE}),
    ),
)


def seed_frame(spark: SparkSession) -> DataFrame:
    """The seed documents as a DataFrame ``(doc_id, title, content, category)``."""
    rows = [(d, t, text, c) for d, t, c, text in SEED_DOCUMENTS]
    return spark.createDataFrame(rows, "doc_id string, title string, content string, category string")


def kb_policy_seed(spark: SparkSession, tables_dir: str, now: dt.datetime = LOAD_TIME) -> DataFrame:
    """Upsert the six seed documents into the table, stamping them with ``now``.

    The literal rows are checked against the table declaration first; a
    violation stops the load before anything is written.
    """
    seed = seed_frame(spark)
    bad = checks.constraint_violations(KB_ARTICLES.conform(seed), KB_ARTICLES, ["doc_id"])
    found = bad.limit(1).collect()
    if found:
        raise ValueError(f"seed document breaks the table declaration: {found[0].asDict()}")
    target = read_table(spark, tables_dir, "kb_articles")
    merged = upsert(target, seed, ["doc_id"], list(kb.KB_VALUES), "last_updated", now)
    table = SnapshotTable(spark, fresh_dir(spark, "kb_seed"))
    table.write(merged)
    return table.read()


def _seed_values_sql() -> str:
    def q(s: str) -> str:
        return "'" + s.replace("'", "''") + "'"

    return ", ".join(f"({q(d)}, {q(t)}, {q(text)}, {q(c)})" for d, t, c, text in SEED_DOCUMENTS)


KB_POLICY_SEED_SQL = f"""
WITH s(doc_id, title, content, category) AS (VALUES {_seed_values_sql()})
SELECT COALESCE(a.doc_id, s.doc_id) AS doc_id,
       CASE WHEN s.doc_id IS NOT NULL THEN s.title ELSE a.title END AS title,
       CASE WHEN s.doc_id IS NOT NULL THEN s.content ELSE a.content END AS content,
       CASE WHEN s.doc_id IS NOT NULL THEN s.category ELSE a.category END AS category,
       CASE WHEN s.doc_id IS NOT NULL THEN TIMESTAMP '{LOAD_TIME:%Y-%m-%d %H:%M:%S}' ELSE a.last_updated END AS last_updated
FROM kb_articles a FULL OUTER JOIN s ON a.doc_id = s.doc_id
"""


def kb_schema_evolve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Migrate the stored table to a declaration with one more column.

    The new ``language`` column is back-filled with its default, the result
    is written as a new snapshot.  The stored file is read as it is, so a
    stored column that the new declaration lacks stops the migration (see
    :func:`metricloom.operators.tables.evolve`).
    """
    from pyspark.sql import types as T

    from metricloom.operators.tables import evolve, with_column
    from metricloom.sources.catalog import ColumnSpec

    spec = with_column(KB_ARTICLES, ColumnSpec("language", T.StringType(), default="'und'"))
    migrated = evolve(spark.read.parquet(table_path(tables_dir, "kb_articles")), spec)
    table = SnapshotTable(spark, fresh_dir(spark, "kb_evolve"))
    table.write(migrated)
    return table.read()


# ------------------------------------------------------------ freshness
def kb_index_lag(spark: SparkSession, tables_dir: str, now: dt.datetime = LOAD_TIME, target_lag: dt.timedelta = TARGET_LAG) -> DataFrame:
    """Delivered versions that have waited longer than the target lag to reach the index.

    The index reflects the stored table.  A version is waiting when it is
    the newest valid version of its document, newer than the stored row and
    carries different content (or a new document).
    """
    stored = read_table(spark, tables_dir, "kb_articles").select(
        "doc_id", F.col("content").alias("_sc"), F.col("last_updated").alias("_su"), F.lit(True).alias("_stored")
    )
    newest = kb.newest_valid_change(read_table(spark, tables_dir, "kb_article_changes"))
    j = newest.join(stored, "doc_id", "left")
    now_c = local_time(now)
    newer = F.col("_su").isNull() | (F.col("_su") < F.col("last_updated"))
    differs = F.col("_stored").isNull() | ~F.col("content").eqNullSafe(F.col("_sc"))
    late = F.col("arrived_at") < now_c - F.lit(target_lag)
    return j.filter(newer & differs & late).select(
        "change_id", "doc_id", F.timestamp_diff("SECOND", F.col("arrived_at"), now_c).cast("bigint").alias("waited_seconds")
    )


KB_INDEX_LAG_SQL = f"""
WITH c AS {_CHANGES_ONCE},
v AS (SELECT * FROM c WHERE doc_id IS NOT NULL AND title IS NOT NULL AND content IS NOT NULL AND category IS NOT NULL
      AND last_updated IS NOT NULL AND length(doc_id) <= 100 AND length(title) <= 500 AND length(category) <= 100),
n AS (SELECT doc_id, arg_max(change_id, (last_updated, change_id)) AS change_id FROM v GROUP BY doc_id)
SELECT v.change_id, v.doc_id,
       CAST((epoch_us(TIMESTAMP '{LOAD_TIME:%Y-%m-%d %H:%M:%S}') - epoch_us(v.arrived_at)) // 1000000 AS BIGINT) AS waited_seconds
FROM n JOIN v ON v.change_id = n.change_id
LEFT JOIN kb_articles a ON a.doc_id = v.doc_id
WHERE (a.doc_id IS NULL OR a.last_updated IS NULL OR a.last_updated < v.last_updated)
  AND (a.doc_id IS NULL OR a.content IS DISTINCT FROM v.content)
  AND v.arrived_at < TIMESTAMP '{LOAD_TIME:%Y-%m-%d %H:%M:%S}' - INTERVAL 1 HOUR
"""


# ------------------------------------------------------------ keyword index
def build_index(spark: SparkSession, tables_dir: str) -> search.KeywordIndex:
    """Tokenize the stored table once and write its keyword index to a new folder."""
    return search.KeywordIndex.build(read_table(spark, tables_dir, "kb_articles"), fresh_dir(spark, "kb_index"))


def saved_index(spark: SparkSession, tables_dir: str) -> search.KeywordIndex:
    """The keyword index of the stored table, built by the first search that needs it.

    Later searches, also of other runs with the same work folder, open what is
    there, until a file of the table changes.
    """
    state = file_state(spark, table_path(tables_dir, "kb_articles"))
    name = f"{work_dir(spark)}/kb_index-{search.KeywordIndex.LAYOUT}-of-{state}"
    if path_exists(spark, name):
        return search.KeywordIndex(spark, name)
    return search.KeywordIndex(spark, publish(spark, build_index(spark, tables_dir).base, name))


def kb_search_index_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build and write the keyword index over ``content``; return its postings.

    Besides the postings the index holds per-document title, category,
    last_updated, length and norm, per-term document frequencies and one
    row of corpus statistics.
    """
    return build_index(spark, tables_dir).postings.select("doc_id", "term", "tf", "doc_len")


def postings_sql(table: str) -> str:
    """Reference SQL of the postings of the documents in ``table``."""
    return f"""
SELECT doc_id, t AS term, CAST(COUNT(*) AS INTEGER) AS tf, CAST(doc_len AS INTEGER) AS doc_len
FROM (SELECT doc_id, toks, len(toks) AS doc_len FROM (SELECT doc_id, {_tok('content')} AS toks FROM {table})) d,
     unnest(d.toks) AS u(t)
GROUP BY doc_id, t, doc_len
"""


KB_SEARCH_INDEX_BUILD_SQL = postings_sql("kb_articles")


def kb_corpus_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Document count, token count, vocabulary size and mean document length."""
    return search.corpus_statistics(read_table(spark, tables_dir, "kb_articles"))


KB_CORPUS_STATISTICS_SQL = f"""
WITH d AS (SELECT {_tok('content')} AS toks FROM kb_articles)
SELECT COUNT(*) AS document_count, CAST(COALESCE(SUM(len(toks)), 0) AS BIGINT) AS token_count,
       (SELECT COUNT(DISTINCT t) FROM d, unnest(d.toks) AS u(t)) AS vocabulary_size,
       CASE WHEN COUNT(*) > 0 THEN CAST(SUM(len(toks)) AS DOUBLE) / COUNT(*) END AS avg_doc_len
FROM d
"""


# ------------------------------------------------------------ search
def keyword_answers(requests: DataFrame, index: search.KeywordIndex, k: int = search.DEFAULT_K) -> DataFrame:
    """BM25 answers ``(request_id, rank, doc_id, title, score)`` for a table of requests."""
    hits = index.bm25(requests, k)
    titles = index.documents.select("doc_id", "title")
    return hits.join(titles, "doc_id", "inner").select("request_id", "rank", "doc_id", "title", "score")


def kb_keyword_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five best documents per search request by BM25 over content, with the category filter."""
    requests = read_table(spark, tables_dir, "search_requests")
    return keyword_answers(requests, saved_index(spark, tables_dir))


def keyword_answers_sql(table: str) -> str:
    """Reference SQL of the five best documents of ``table`` per search request."""
    return f"""
WITH docs AS (SELECT doc_id, title, category, {_tok('content')} AS toks FROM {table}),
post AS (SELECT doc_id, category, doc_len, t AS term, COUNT(*) AS tf
         FROM (SELECT *, len(toks) AS doc_len FROM docs) d, unnest(d.toks) AS u(t) GROUP BY doc_id, category, doc_len, t),
st AS (SELECT COUNT(*) AS n, AVG(len(toks)) AS avgdl FROM docs),
dfs AS (SELECT term, COUNT(*) AS df FROM post GROUP BY term),
q AS (SELECT request_id, category AS qcat, list_distinct({_tok('query_text')}) AS qt FROM search_requests),
qterm AS (SELECT request_id, qcat, t AS term FROM q, unnest(q.qt) AS u(t)),
scored AS (
  SELECT qterm.request_id, post.doc_id,
         SUM(ln(1 + (st.n - dfs.df + 0.5) / (dfs.df + 0.5)) * post.tf * 2.2
             / (post.tf + 1.2 * (0.25 + 0.75 * post.doc_len / st.avgdl))) AS score
  FROM qterm JOIN post ON post.term = qterm.term AND (qterm.qcat IS NULL OR post.category = qterm.qcat)
  JOIN dfs ON dfs.term = qterm.term CROSS JOIN st
  GROUP BY 1, 2),
ranked AS (SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY round(score, 6) DESC, doc_id) AS rk
           FROM scored WHERE score > 0)
SELECT r.request_id, CAST(r.rk AS INTEGER) AS rank, r.doc_id, d.title, r.score
FROM ranked r JOIN docs d ON d.doc_id = r.doc_id WHERE r.rk <= 5
"""


KB_KEYWORD_SEARCH_SQL = keyword_answers_sql("kb_articles")


def kb_vector_nearest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five nearest documents per request by cosine of term-count vectors."""
    requests = read_table(spark, tables_dir, "search_requests")
    return saved_index(spark, tables_dir).cosine(requests)


KB_VECTOR_NEAREST_SQL = f"""
WITH docs AS (SELECT doc_id, category, {_tok('content')} AS toks FROM kb_articles),
post AS (SELECT doc_id, category, t AS term, COUNT(*) AS tf FROM docs, unnest(docs.toks) AS u(t) GROUP BY doc_id, category, t),
dn AS (SELECT doc_id, sqrt(SUM(tf * tf)) AS dn FROM post GROUP BY doc_id),
q AS (SELECT request_id, category AS qcat, {_tok('query_text')} AS toks FROM search_requests),
qtf AS (SELECT request_id, qcat, t AS term, COUNT(*) AS qtf FROM q, unnest(q.toks) AS u(t) GROUP BY request_id, qcat, t),
qn AS (SELECT request_id, sqrt(SUM(qtf * qtf)) AS qn FROM qtf GROUP BY request_id),
dots AS (SELECT qtf.request_id, post.doc_id, SUM(qtf.qtf * post.tf) AS dot
         FROM qtf JOIN post ON post.term = qtf.term AND (qtf.qcat IS NULL OR post.category = qtf.qcat) GROUP BY 1, 2),
sims AS (SELECT dots.request_id, dots.doc_id, dots.dot / (dn.dn * qn.qn) AS similarity
         FROM dots JOIN dn ON dn.doc_id = dots.doc_id JOIN qn ON qn.request_id = dots.request_id),
ranked AS (SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY round(similarity, 6) DESC, doc_id) AS rk
           FROM sims WHERE similarity > 0)
SELECT request_id, CAST(rk AS INTEGER) AS rank, doc_id, similarity FROM ranked WHERE rk <= 5
"""


def search_query_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Search requests grouped by normalized question, with counts and first/last time asked."""
    from metricloom.functions.text import normalized_text

    req = read_table(spark, tables_dir, "search_requests").withColumn("normalized_query", normalized_text("query_text"))
    return (
        req.filter(F.col("normalized_query") != "")
        .groupBy("normalized_query")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("request_count"),
            F.count("category").cast("bigint").alias("filtered_count"),
            F.min("asked_at").alias("first_asked_at"),
            F.max("asked_at").alias("last_asked_at"),
        )
    )


SEARCH_QUERY_FREQUENCY_SQL = f"""
SELECT array_to_string({_tok('query_text')}, ' ') AS normalized_query, COUNT(*) AS request_count,
       COUNT(category) AS filtered_count, MIN(asked_at) AS first_asked_at, MAX(asked_at) AS last_asked_at
FROM search_requests WHERE len({_tok('query_text')}) > 0 GROUP BY 1
"""


def kb_unanswered_questions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Questions the keyword search finds no document for, by normalized text and category.

    A request is unanswered when none of its terms occurs in a document of
    its category (or of any category when it has none).  Requests without a
    single token are not questions and are left out.  Shows where the
    knowledge base lacks content for what people ask.
    """
    from metricloom.functions.text import normalized_text, tokens

    questions = (
        read_table(spark, tables_dir, "search_requests")
        .groupBy(normalized_text("query_text").alias("normalized_query"), "category")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("request_count"),
            F.min("asked_at").alias("first_asked_at"),
            F.max("asked_at").alias("last_asked_at"),
        )
        .filter(F.col("normalized_query") != "")
    )
    # A document answers questions of its own category and questions without one.
    words = read_table(spark, tables_dir, "kb_articles").select("category", F.explode(F.array_distinct(tokens("content"))).alias("term"))
    written = words.distinct().select("term", F.explode(F.array("category", F.lit(None))).alias("asked_in")).distinct()
    asked = questions.select("normalized_query", "category", F.explode(F.split("normalized_query", " ")).alias("word"))
    found = (F.col("word") == F.col("term")) & F.col("category").eqNullSafe(F.col("asked_in"))
    answered = asked.join(written, found, "left_semi").select(F.col("normalized_query").alias("_q"), F.col("category").alias("_c")).distinct()
    same = (F.col("normalized_query") == F.col("_q")) & F.col("category").eqNullSafe(F.col("_c"))
    return questions.join(answered, same, "left_anti")


KB_UNANSWERED_QUESTIONS_SQL = f"""
WITH docs AS (SELECT category, {_tok('content')} AS toks FROM kb_articles),
vocab AS (SELECT DISTINCT category, t AS term FROM docs, unnest(docs.toks) AS u(t)),
q AS (SELECT request_id, category, asked_at, {_tok('query_text')} AS qt FROM search_requests),
answered AS (
  SELECT DISTINCT q.request_id FROM q, unnest(q.qt) AS u(t)
  JOIN vocab v ON v.term = u.t AND (q.category IS NULL OR v.category = q.category))
SELECT array_to_string(qt, ' ') AS normalized_query, category, COUNT(*) AS request_count,
       MIN(asked_at) AS first_asked_at, MAX(asked_at) AS last_asked_at
FROM q WHERE len(qt) > 0 AND request_id NOT IN (SELECT request_id FROM answered)
GROUP BY 1, 2
"""


def kb_category_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents, tokens and filtered search requests per category.

    Compares what is written with what is asked: a category with many
    requests and few documents or tokens needs content.  Requests without a
    category search everything and are not counted.  Both sides are reduced
    per category before they are combined, so the combination sees one row
    per category and side.
    """
    from metricloom.functions.text import tokens

    docs = read_table(spark, tables_dir, "kb_articles").groupBy("category").agg(
        F.count(F.lit(1)).cast("bigint").alias("document_count"),
        F.sum(F.size(tokens("content"))).cast("bigint").alias("token_count"),
    )
    asked = (
        read_table(spark, tables_dir, "search_requests")
        .filter(F.col("category").isNotNull())
        .groupBy("category")
        .agg(F.count(F.lit(1)).cast("bigint").alias("request_count"))
    )
    both = docs.unionByName(asked, allowMissingColumns=True).groupBy("category").agg(
        *[F.coalesce(F.max(c), F.lit(0)).cast("bigint").alias(c) for c in ("document_count", "token_count", "request_count")]
    )
    return both


KB_CATEGORY_COVERAGE_SQL = f"""
WITH d AS (SELECT category, COUNT(*) AS dn, SUM(len({_tok('content')})) AS tn FROM kb_articles GROUP BY 1),
r AS (SELECT category, COUNT(*) AS rn FROM search_requests WHERE category IS NOT NULL GROUP BY 1),
c AS (SELECT category FROM d UNION SELECT category FROM r)
SELECT c.category, CAST(COALESCE(d.dn, 0) AS BIGINT) AS document_count, CAST(COALESCE(d.tn, 0) AS BIGINT) AS token_count,
       CAST(COALESCE(r.rn, 0) AS BIGINT) AS request_count
FROM c LEFT JOIN d ON d.category IS NOT DISTINCT FROM c.category LEFT JOIN r ON r.category IS NOT DISTINCT FROM c.category
"""


# ------------------------------------------------------------ tiers
def customer_tier_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Answer tier requests given a customer id as text."""
    from metricloom.functions.tiers import with_tier

    lookups = read_table(spark, tables_dir, "tier_lookups")
    customers = read_table(spark, tables_dir, "customers")
    return with_tier(lookups, customers).select("lookup_id", "customer_id", "tier", "id_error")


CUSTOMER_TIER_LOOKUP_SQL = """
WITH t AS (
  SELECT lookup_id, customer_id, regexp_full_match(trim(customer_id), '[0-9]+') AS ok,
         ltrim(trim(customer_id), '0') AS digits FROM tier_lookups)
SELECT t.lookup_id, t.customer_id,
       CASE WHEN c.c_custkey IS NULL THEN NULL WHEN c.c_acctbal > 9000 THEN 'Enterprise'
            WHEN c.c_acctbal > 5000 THEN 'Business' ELSE 'Starter' END AS tier,
       COALESCE(NOT t.ok, false) AS id_error
FROM t LEFT JOIN customers c
  ON t.ok AND length(t.digits) <= 19 AND c.c_custkey = TRY_CAST(CASE WHEN t.digits = '' THEN '0' ELSE t.digits END AS HUGEINT)
"""
