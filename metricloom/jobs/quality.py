"""Loading and checking the sales tables.

Jobs that persist results write them below the session's shared work
folder (``spark.checkpoint.dir``) as new snapshots and return the written
copy, so later steps read files instead of recomputing the lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metricloom.functions.labels import MARKET_SEGMENTS, ORDER_STATUSES, REGION_NAMES
from metricloom.functions.money import round_money
from metricloom.jobs._sql import NET, money_sql
from metricloom.operators import checks
from metricloom.plans.sales import sales_model
from metricloom.runtime import fresh_dir
from metricloom.sources.catalog import SALES_TABLES, TABLES, read_table


def sales_tables_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the five sales tables with declared types and profile their keys.

    Each table is read, cast to its declared schema (money to
    ``decimal(12,2)``, dates to ``date``) and written as a new snapshot;
    nothing is removed.  The report counts rows read, rows with a NULL key
    part and rows whose non-NULL key is shared with another row.
    """
    out_dir = fresh_dir(spark, "sales_tables")
    report = None
    for name in SALES_TABLES:
        spec = TABLES[name]
        read_table(spark, tables_dir, name).write.parquet(f"{out_dir}/{name}.parquet")
        written = spark.read.parquet(f"{out_dir}/{name}.parquet")
        prof = checks.key_profile(written, spec.keys).select(F.lit(name).alias("table_name"), "*")
        report = prof if report is None else report.unionByName(prof)
    return report


def _load_sql(table: str, keys: list[str]) -> str:
    k = ", ".join(keys)
    null = " OR ".join(f"{c} IS NULL" for c in keys)
    return f"""
SELECT '{table}' AS table_name, CAST(COALESCE(SUM(n), 0) AS BIGINT) AS row_count,
       CAST(COALESCE(SUM(CASE WHEN {null} THEN n END), 0) AS BIGINT) AS null_key_rows,
       CAST(COALESCE(SUM(CASE WHEN NOT ({null}) AND n > 1 THEN n END), 0) AS BIGINT) AS duplicate_key_rows
FROM (SELECT {k}, COUNT(*) AS n FROM {table} GROUP BY {k}) t"""


SALES_TABLES_LOAD_SQL = "\nUNION ALL".join(
    _load_sql(t, list(TABLES[t].keys)) for t in SALES_TABLES
)


def line_items_key_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Declared line keys that are NULL or shared by several rows."""
    lines = read_table(spark, tables_dir, "line_items")
    return checks.key_violations(lines, ["l_orderkey", "l_linenumber"])


LINE_ITEMS_KEY_CHECK_SQL = """
SELECT l_orderkey, l_linenumber, SUM(m) AS row_count, COUNT(*) AS distinct_rows
FROM (SELECT *, COUNT(*) AS m FROM line_items GROUP BY ALL) v
GROUP BY l_orderkey, l_linenumber
HAVING SUM(m) > 1 OR l_orderkey IS NULL OR l_linenumber IS NULL
"""


def line_items_exact_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Line rows with exact re-deliveries collapsed; conflicting versions kept.

    Writes the de-duplicated table and, beside it, the keys that hold more
    than one distinct version with their version count; returns the former.
    """
    lines = read_table(spark, tables_dir, "line_items")
    out_dir = fresh_dir(spark, "line_items_dedup")
    lines.distinct().write.parquet(f"{out_dir}/line_items.parquet")
    deduped = spark.read.parquet(f"{out_dir}/line_items.parquet")
    conflicts = (
        checks.key_violations(deduped, ["l_orderkey", "l_linenumber"])
        .filter(F.col("distinct_rows") > 1)
        .select("l_orderkey", "l_linenumber", F.col("distinct_rows").alias("versions"))
    )
    conflicts.write.parquet(f"{out_dir}/line_item_conflicts.parquet")
    return deduped


LINE_ITEMS_EXACT_DEDUP_SQL = "SELECT DISTINCT * FROM line_items"


def relationship_orphans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Foreign key values that name no parent, for each relationship of the model."""
    return checks.all_orphans(sales_model(spark, tables_dir))


def _orphan_sql(name, child, fk, parent, pk):
    return f"""
SELECT '{name}' AS relationship, CAST(c.{fk} AS BIGINT) AS foreign_key, COUNT(*) AS child_rows
FROM {child} c WHERE c.{fk} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {parent} p WHERE p.{pk} = c.{fk})
GROUP BY c.{fk}"""


RELATIONSHIP_ORPHANS_SQL = "\nUNION ALL".join(
    [
        _orphan_sql("orders_to_customers", "order_headers", "o_custkey", "customers", "c_custkey"),
        _orphan_sql("line_items_to_orders", "line_items", "l_orderkey", "order_headers", "o_orderkey"),
        _orphan_sql("customers_to_nations", "customers", "c_nationkey", "geo_nations", "n_nationkey"),
        _orphan_sql("nations_to_regions", "geo_nations", "n_regionkey", "geo_regions", "r_regionkey"),
    ]
)


def accepted_values_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Segments, order statuses and region names outside the documented lists."""
    parts = [
        checks.unexpected_values(read_table(spark, tables_dir, "customers"), "customers", "c_mktsegment", MARKET_SEGMENTS),
        checks.unexpected_values(read_table(spark, tables_dir, "order_headers"), "order_headers", "o_orderstatus", ORDER_STATUSES),
        checks.unexpected_values(read_table(spark, tables_dir, "geo_regions"), "geo_regions", "r_name", REGION_NAMES),
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


ACCEPTED_VALUES_CHECK_SQL = """
SELECT 'customers' AS table_name, 'c_mktsegment' AS column_name, c_mktsegment AS value, COUNT(*) AS row_count
FROM customers WHERE c_mktsegment NOT IN ('AUTOMOBILE', 'BUILDING', 'FURNITURE', 'HOUSEHOLD', 'MACHINERY') GROUP BY 3
UNION ALL
SELECT 'order_headers', 'o_orderstatus', o_orderstatus, COUNT(*)
FROM order_headers WHERE o_orderstatus NOT IN ('F', 'O', 'P') GROUP BY 3
UNION ALL
SELECT 'geo_regions', 'r_name', r_name, COUNT(*)
FROM geo_regions WHERE r_name NOT IN ('AFRICA', 'AMERICA', 'ASIA', 'EUROPE', 'MIDDLE EAST') GROUP BY 3
"""

# The approved SQL of the two verified queries, stated as approved; only the
# table names are parameters (``{line_items}`` and so on name the views of
# one run).
APPROVED_QUERIES = {
    "revenue_by_region": (
        "SELECT regions.r_name AS region_name, SUM(line_items.l_extendedprice * (1 - line_items.l_discount)) AS total_revenue "
        "FROM {line_items} line_items JOIN {orders} orders ON line_items.l_orderkey = orders.o_orderkey "
        "JOIN {customers} customers ON orders.o_custkey = customers.c_custkey "
        "JOIN {nations} nations ON customers.c_nationkey = nations.n_nationkey "
        "JOIN {regions} regions ON nations.n_regionkey = regions.r_regionkey "
        "GROUP BY regions.r_name ORDER BY total_revenue DESC"
    ),
    "top_customers": (
        "SELECT customers.c_name AS customer_name, SUM(line_items.l_extendedprice * (1 - line_items.l_discount)) AS total_revenue "
        "FROM {line_items} line_items JOIN {orders} orders ON line_items.l_orderkey = orders.o_orderkey "
        "JOIN {customers} customers ON orders.o_custkey = customers.c_custkey "
        "GROUP BY customers.c_name ORDER BY total_revenue DESC, customer_name LIMIT 10"
    ),
}


def verified_queries_reconcile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare the model's answers to the two approved queries with the approved SQL.

    The approved SQL runs through Spark SQL over temporary views of the same
    tables; money is rounded to cents on both sides and the answers are
    compared as multisets.
    """
    import uuid

    from metricloom.jobs import sales
    from metricloom.plans.sales import STORED

    tag = uuid.uuid4().hex[:8]
    views = {}
    for logical, stored in STORED.items():
        view = f"approved_{tag}_{logical}"
        read_table(spark, tables_dir, stored).createOrReplaceTempView(view)
        views[logical] = view
    model_answers = {
        "revenue_by_region": sales.revenue_by_region(spark, tables_dir),
        "top_customers": sales.top_customers(spark, tables_dir),
    }
    out = None
    for name, sql in APPROVED_QUERIES.items():
        approved = spark.sql(sql.format(**views))
        approved = approved.select(approved.columns[0], round_money("total_revenue").alias("total_revenue"))
        r = checks.reconcile(name, model_answers[name], approved)
        out = r if out is None else out.unionByName(r)
    # Views are resolved when the SQL is analysed, so they can go now.
    for view in views.values():
        spark.catalog.dropTempView(view)
    return out


VERIFIED_QUERIES_RECONCILE_SQL = """
SELECT 'revenue_by_region' AS query_name, CAST(COUNT(*) AS BIGINT) AS row_count, CAST(0 AS BIGINT) AS missing_rows, CAST(0 AS BIGINT) AS extra_rows
FROM (SELECT r.r_name FROM line_items l JOIN order_headers o ON l.l_orderkey = o.o_orderkey JOIN customers c ON o.o_custkey = c.c_custkey
      JOIN geo_nations n ON c.c_nationkey = n.n_nationkey JOIN geo_regions r ON n.n_regionkey = r.r_regionkey GROUP BY r.r_name) t
UNION ALL
SELECT 'top_customers', CAST(LEAST(COUNT(*), 10) AS BIGINT), 0, 0
FROM (SELECT c.c_name FROM line_items l JOIN order_headers o ON l.l_orderkey = o.o_orderkey JOIN customers c ON o.o_custkey = c.c_custkey
      GROUP BY c.c_name) t
"""
