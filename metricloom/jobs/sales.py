"""Sales questions answered through the sales model.

Each job takes ``(spark, tables_dir)`` and returns a lazy DataFrame.  Money
is summed exactly and rounded half up to cents once, on output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from metricloom.functions import money
from metricloom.functions.labels import order_status_label
from metricloom.functions.tiers import customer_tier
from metricloom.jobs._sql import DISC, NET, exact_mean_sql, money_sql
from metricloom.plans.semantic import Filter
from metricloom.plans.sales import load_sales_frames, order_date_range, sales_model
from metricloom.sources.catalog import read_table

EXACT = T.DecimalType(38, 6)

# Joins of the approved queries, written once for the reference SQL below.
_LINES_TO_REGIONS = """
FROM line_items l
JOIN order_headers o ON l.l_orderkey = o.o_orderkey
JOIN customers c ON o.o_custkey = c.c_custkey
JOIN geo_nations n ON c.c_nationkey = n.n_nationkey
JOIN geo_regions r ON n.n_regionkey = r.r_regionkey"""

_LINES_LEFT_TO_REGIONS = """
FROM line_items l
LEFT JOIN order_headers o ON l.l_orderkey = o.o_orderkey
LEFT JOIN customers c ON o.o_custkey = c.c_custkey
LEFT JOIN geo_nations n ON c.c_nationkey = n.n_nationkey
LEFT JOIN geo_regions r ON n.n_regionkey = r.r_regionkey"""


# ---------------------------------------------------------------- revenue
def total_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue after discount over every line item (tax excluded)."""
    return sales_model(spark, tables_dir).query(["total_revenue"])


TOTAL_REVENUE_SQL = f"SELECT {money_sql(f'SUM({NET})')} AS total_revenue FROM line_items l"


def revenue_by_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approved query: revenue per customer region, largest first.

    Lines that fail any join are dropped (inner joins, as approved).
    """
    return sales_model(spark, tables_dir).query(
        ["total_revenue"],
        ["region_name"],
        how="inner",
        order_by=[F.col("total_revenue").desc_nulls_last(), F.col("region_name")],
    )


REVENUE_BY_REGION_SQL = f"""
SELECT r.r_name AS region_name, {money_sql(f'SUM({NET})')} AS total_revenue
{_LINES_TO_REGIONS}
GROUP BY r.r_name
ORDER BY total_revenue DESC NULLS LAST, region_name
"""


def revenue_with_tax_by_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue after discount and the same plus tax, per customer region.

    Lines that reach no region are kept in a NULL region, so the regions add
    up to the overall totals.
    """
    return sales_model(spark, tables_dir).query(["total_revenue", "total_taxed_revenue"], ["region_name"])


REVENUE_WITH_TAX_BY_REGION_SQL = f"""
SELECT r.r_name AS region_name, {money_sql(f'SUM({NET})')} AS total_revenue,
       {money_sql(f'SUM({NET} * (1 + l.l_tax))')} AS total_taxed_revenue
{_LINES_LEFT_TO_REGIONS}
GROUP BY r.r_name
"""


def revenue_by_region_formatted(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue by region, rounded to cents and shown as dollar text."""
    df = revenue_by_region(spark, tables_dir)
    return df.withColumn("revenue_text", money.format_currency("total_revenue"))


REVENUE_BY_REGION_FORMATTED_SQL = f"""
SELECT region_name, total_revenue,
       CASE WHEN total_revenue IS NULL THEN NULL
            ELSE (CASE WHEN total_revenue < 0 THEN '-$' ELSE '$' END) || format('{{:,.2f}}', ABS(total_revenue)::DOUBLE) END
         AS revenue_text
FROM ({REVENUE_BY_REGION_SQL}) t
"""


def revenue_by_nation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue per customer nation; lines that reach no nation form the NULL row."""
    return sales_model(spark, tables_dir).query(["total_revenue"], ["nation_name"])


REVENUE_BY_NATION_SQL = f"""
SELECT n.n_name AS nation_name, {money_sql(f'SUM({NET})')} AS total_revenue
FROM line_items l
LEFT JOIN order_headers o ON l.l_orderkey = o.o_orderkey
LEFT JOIN customers c ON o.o_custkey = c.c_custkey
LEFT JOIN geo_nations n ON c.c_nationkey = n.n_nationkey
GROUP BY n.n_name
"""


def revenue_by_order_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue per calendar (year, month) of the order date."""
    return sales_model(spark, tables_dir).query(["total_revenue"], ["order_year", "order_month"])


REVENUE_BY_ORDER_MONTH_SQL = f"""
SELECT CAST(year(o.o_orderdate) AS INTEGER) AS order_year, CAST(month(o.o_orderdate) AS INTEGER) AS order_month,
       {money_sql(f'SUM({NET})')} AS total_revenue
FROM line_items l LEFT JOIN order_headers o ON l.l_orderkey = o.o_orderkey
GROUP BY 1, 2
"""

REVENUE_RANGE = ("2022-01-01", "2023-01-01")


def revenue_in_date_range(spark: SparkSession, tables_dir: str, start: str | None = REVENUE_RANGE[0], end: str | None = REVENUE_RANGE[1]) -> DataFrame:
    """Revenue by customer region for orders placed in ``[start, end)``."""
    return sales_model(spark, tables_dir).query(["total_revenue"], ["region_name"], where=order_date_range(start, end))


REVENUE_IN_DATE_RANGE_SQL = f"""
SELECT r.r_name AS region_name, {money_sql(f'SUM({NET})')} AS total_revenue
FROM line_items l
JOIN order_headers o ON l.l_orderkey = o.o_orderkey
LEFT JOIN customers c ON o.o_custkey = c.c_custkey
LEFT JOIN geo_nations n ON c.c_nationkey = n.n_nationkey
LEFT JOIN geo_regions r ON n.n_regionkey = r.r_regionkey
WHERE o.o_orderdate >= DATE '{REVENUE_RANGE[0]}' AND o.o_orderdate < DATE '{REVENUE_RANGE[1]}'
GROUP BY r.r_name
"""

CUSTOMER_RANGE = ("2023-01-01", "2024-01-01")


def customers_ordering_in_range(spark: SparkSession, tables_dir: str, start: str | None = CUSTOMER_RANGE[0], end: str | None = CUSTOMER_RANGE[1]) -> DataFrame:
    """Customers per market segment who ordered in ``[start, end)`` (a semi-join)."""
    return sales_model(spark, tables_dir).query(
        ["customer_count"], ["market_segment"], where=order_date_range(start, end)
    )


CUSTOMERS_ORDERING_IN_RANGE_SQL = f"""
SELECT c.c_mktsegment AS market_segment, COUNT(*) AS customer_count
FROM customers c
WHERE EXISTS (SELECT 1 FROM order_headers o WHERE o.o_custkey = c.c_custkey
              AND o.o_orderdate >= DATE '{CUSTOMER_RANGE[0]}' AND o.o_orderdate < DATE '{CUSTOMER_RANGE[1]}')
GROUP BY 1
"""


def revenue_by_customer_tier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue per customer tier; lines failing a join are left out."""
    df = sales_model(spark, tables_dir).query(["total_revenue"], ["customer_tier"], how="inner")
    return df.select(F.col("customer_tier").alias("tier"), "total_revenue")


_TIER_SQL = "CASE WHEN c.c_acctbal > 9000 THEN 'Enterprise' WHEN c.c_acctbal > 5000 THEN 'Business' ELSE 'Starter' END"

REVENUE_BY_CUSTOMER_TIER_SQL = f"""
SELECT {_TIER_SQL} AS tier, {money_sql(f'SUM({NET})')} AS total_revenue
FROM line_items l JOIN order_headers o ON l.l_orderkey = o.o_orderkey JOIN customers c ON o.o_custkey = c.c_custkey
GROUP BY 1
"""


def tier_mix_by_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers and revenue per tier within each region, with the tier's revenue share.

    Customers and lines that reach no region are left out.  The share is the
    tier's exact revenue over the region's; the window runs over the
    aggregated result (regions x tiers rows), not over the lines.
    """
    from pyspark.sql import Window

    exact = sales_model(spark, tables_dir).query(
        ["customer_count", "total_revenue"], ["region_name", "customer_tier"], how="inner", round_to=None
    )
    rev = F.col("total_revenue").cast("double")
    return exact.select(
        "region_name",
        "customer_tier",
        "customer_count",
        money.round_money("total_revenue").alias("total_revenue"),
        (rev / F.sum(rev).over(Window.partitionBy("region_name"))).alias("revenue_share"),
    )


TIER_MIX_BY_REGION_SQL = f"""
WITH cr AS (
  SELECT c.c_custkey, {_TIER_SQL} AS tier, r.r_name AS region_name
  FROM customers c JOIN geo_nations n ON c.c_nationkey = n.n_nationkey JOIN geo_regions r ON n.n_regionkey = r.r_regionkey),
cus AS (SELECT region_name, tier, COUNT(c_custkey) AS v FROM cr GROUP BY 1, 2),
rev AS (
  SELECT cr.region_name, cr.tier, SUM({NET}) AS v
  FROM line_items l JOIN order_headers o ON l.l_orderkey = o.o_orderkey JOIN cr ON o.o_custkey = cr.c_custkey
  GROUP BY 1, 2),
dims AS (SELECT region_name, tier FROM cus UNION SELECT region_name, tier FROM rev)
SELECT d.region_name, d.tier AS customer_tier, COALESCE(cus.v, 0) AS customer_count, {money_sql('rev.v')} AS total_revenue,
       CAST(rev.v AS DOUBLE) / SUM(CAST(rev.v AS DOUBLE)) OVER (PARTITION BY d.region_name) AS revenue_share
FROM dims d
LEFT JOIN cus ON cus.region_name = d.region_name AND cus.tier = d.tier
LEFT JOIN rev ON rev.region_name = d.region_name AND rev.tier = d.tier
"""


def order_revenue_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue and line count per order key of the line items, with a header flag.

    Lines are reduced to one row per order key before the join, so an order
    with millions of lines costs one row in the join.
    """
    frames = load_sales_frames(spark, tables_dir)
    per_order = frames["line_items"].groupBy("l_orderkey").agg(
        F.count(F.lit(1)).alias("line_count"), F.sum(money.net_price()).alias("_revenue")
    )
    headers = frames["orders"].select(F.col("o_orderkey"))
    joined = per_order.join(headers, per_order["l_orderkey"] == headers["o_orderkey"], "left")
    return joined.select(
        "l_orderkey",
        "line_count",
        money.round_money("_revenue").alias("revenue"),
        F.col("o_orderkey").isNotNull().alias("has_header"),
    )


ORDER_REVENUE_ROLLUP_SQL = f"""
SELECT l.l_orderkey, COUNT(*) AS line_count, {money_sql(f'SUM({NET})')} AS revenue,
       bool_or(o.o_orderkey IS NOT NULL) AS has_header
FROM line_items l LEFT JOIN order_headers o ON l.l_orderkey = o.o_orderkey
GROUP BY l.l_orderkey
"""


# ------------------------------------------------------- other metrics
def order_count_by_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders per status code as stored, orders without lines included."""
    return sales_model(spark, tables_dir).query(["order_count"], ["order_status"])


ORDER_COUNT_BY_STATUS_SQL = """
SELECT o_orderstatus AS order_status, COUNT(o_orderkey) AS order_count FROM order_headers GROUP BY 1
"""


def open_order_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sample question 'how many orders are still open': status exactly 'O'."""
    return sales_model(spark, tables_dir).query(
        ["order_count"], where=[Filter("orders", lambda: F.col("o_orderstatus") == "O", "open")]
    )


OPEN_ORDER_COUNT_SQL = "SELECT COUNT(o_orderkey) AS order_count FROM order_headers WHERE o_orderstatus = 'O'"


def average_order_value_by_priority(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean order header total per priority (not revenue divided by orders)."""
    return sales_model(spark, tables_dir).query(["average_order_value"], ["order_priority"])


AVERAGE_ORDER_VALUE_BY_PRIORITY_SQL = f"""
SELECT o_orderpriority AS order_priority,
       {exact_mean_sql('SUM(o_totalprice)', 'COUNT(o_totalprice)')} AS average_order_value
FROM order_headers GROUP BY 1
"""


def average_order_value_by_segment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean order header total per customer market segment."""
    return sales_model(spark, tables_dir).query(["average_order_value"], ["market_segment"])


AVERAGE_ORDER_VALUE_BY_SEGMENT_SQL = f"""
SELECT c.c_mktsegment AS market_segment,
       {exact_mean_sql('SUM(o.o_totalprice)', 'COUNT(o.o_totalprice)')} AS average_order_value
FROM order_headers o LEFT JOIN customers c ON o.o_custkey = c.c_custkey GROUP BY 1
"""


def customer_count_by_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers per region, including customers that never ordered."""
    return sales_model(spark, tables_dir).query(["customer_count"], ["region_name"])


CUSTOMER_COUNT_BY_REGION_SQL = """
SELECT r.r_name AS region_name, COUNT(c.c_custkey) AS customer_count
FROM customers c LEFT JOIN geo_nations n ON c.c_nationkey = n.n_nationkey
LEFT JOIN geo_regions r ON n.n_regionkey = r.r_regionkey GROUP BY 1
"""


def total_discount_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Discount given in money per order year."""
    return sales_model(spark, tables_dir).query(["total_discount"], ["order_year"])


TOTAL_DISCOUNT_BY_YEAR_SQL = f"""
SELECT CAST(year(o.o_orderdate) AS INTEGER) AS order_year, {money_sql(f'SUM({DISC})')} AS total_discount
FROM line_items l LEFT JOIN order_headers o ON l.l_orderkey = o.o_orderkey GROUP BY 1
"""


def avg_line_price_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean gross line price per month number of the order date, all years pooled."""
    return sales_model(spark, tables_dir).query(["avg_line_price"], ["order_month"])


AVG_LINE_PRICE_BY_MONTH_SQL = f"""
SELECT CAST(month(o.o_orderdate) AS INTEGER) AS order_month,
       {exact_mean_sql('SUM(l.l_extendedprice)', 'COUNT(l.l_extendedprice)')} AS avg_line_price
FROM line_items l LEFT JOIN order_headers o ON l.l_orderkey = o.o_orderkey GROUP BY 1
"""


def segment_three_grains(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue, orders and customers per segment, each at its own grain."""
    return sales_model(spark, tables_dir).query(
        ["total_revenue", "order_count", "customer_count"], ["market_segment"]
    )


SEGMENT_THREE_GRAINS_SQL = f"""
WITH rev AS (
  SELECT c.c_mktsegment AS seg, SUM({NET}) AS v
  FROM line_items l LEFT JOIN order_headers o ON l.l_orderkey = o.o_orderkey
  LEFT JOIN customers c ON o.o_custkey = c.c_custkey GROUP BY 1),
ord AS (
  SELECT c.c_mktsegment AS seg, COUNT(o.o_orderkey) AS v
  FROM order_headers o LEFT JOIN customers c ON o.o_custkey = c.c_custkey GROUP BY 1),
cus AS (SELECT c_mktsegment AS seg, COUNT(c_custkey) AS v FROM customers GROUP BY 1),
segs AS (SELECT seg FROM rev UNION SELECT seg FROM ord UNION SELECT seg FROM cus)
SELECT s.seg AS market_segment, {money_sql('rev.v')} AS total_revenue,
       COALESCE(ord.v, 0) AS order_count, COALESCE(cus.v, 0) AS customer_count
FROM segs s
LEFT JOIN rev ON rev.seg IS NOT DISTINCT FROM s.seg
LEFT JOIN ord ON ord.seg IS NOT DISTINCT FROM s.seg
LEFT JOIN cus ON cus.seg IS NOT DISTINCT FROM s.seg
"""


def region_year_metric_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All line and order metrics by customer region and order year."""
    return sales_model(spark, tables_dir).query(
        ["total_revenue", "total_discount", "avg_line_price", "order_count", "average_order_value"],
        ["region_name", "order_year"],
    )


REGION_YEAR_METRIC_GRID_SQL = f"""
WITH li AS (
  SELECT r.r_name AS region_name, CAST(year(o.o_orderdate) AS INTEGER) AS order_year,
         SUM({NET}) AS rev, SUM({DISC}) AS disc,
         SUM(l.l_extendedprice) AS ps, COUNT(l.l_extendedprice) AS pn
  {_LINES_LEFT_TO_REGIONS}
  GROUP BY 1, 2),
od AS (
  SELECT r.r_name AS region_name, CAST(year(o.o_orderdate) AS INTEGER) AS order_year,
         COUNT(o.o_orderkey) AS oc, SUM(o.o_totalprice) AS ts, COUNT(o.o_totalprice) AS tn
  FROM order_headers o
  LEFT JOIN customers c ON o.o_custkey = c.c_custkey
  LEFT JOIN geo_nations n ON c.c_nationkey = n.n_nationkey
  LEFT JOIN geo_regions r ON n.n_regionkey = r.r_regionkey
  GROUP BY 1, 2),
k AS (SELECT region_name, order_year FROM li UNION SELECT region_name, order_year FROM od)
SELECT k.region_name, k.order_year,
       {money_sql('li.rev')} AS total_revenue, {money_sql('li.disc')} AS total_discount,
       {exact_mean_sql('li.ps', 'li.pn')} AS avg_line_price,
       COALESCE(od.oc, 0) AS order_count,
       {exact_mean_sql('od.ts', 'od.tn')} AS average_order_value
FROM k
LEFT JOIN li ON li.region_name IS NOT DISTINCT FROM k.region_name AND li.order_year IS NOT DISTINCT FROM k.order_year
LEFT JOIN od ON od.region_name IS NOT DISTINCT FROM k.region_name AND od.order_year IS NOT DISTINCT FROM k.order_year
"""


def unique_customers_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct existing customers who ordered, per order year."""
    return sales_model(spark, tables_dir).count_distinct("customers", ["order_year"], alias="customer_count")


UNIQUE_CUSTOMERS_BY_YEAR_SQL = """
SELECT CAST(year(o.o_orderdate) AS INTEGER) AS order_year, COUNT(DISTINCT c.c_custkey) AS customer_count
FROM order_headers o JOIN customers c ON o.o_custkey = c.c_custkey GROUP BY 1
"""


def customers_per_tier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers in each tier derived from account balance."""
    df = sales_model(spark, tables_dir).query(["customer_count"], ["customer_tier"])
    return df.select(F.col("customer_tier").alias("tier"), "customer_count")


CUSTOMERS_PER_TIER_SQL = f"SELECT {_TIER_SQL} AS tier, COUNT(*) AS customer_count FROM customers c GROUP BY 1"


# ------------------------------------------------------------------ top-n
def top_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approved query: the ten customer names with the highest revenue.

    Groups by name, so namesakes merge; ties go to the smaller name.
    """
    top = sales_model(spark, tables_dir).top("total_revenue", ["customer_name"], 10, how="inner")
    return top.orderBy("rank").select("customer_name", "total_revenue")


TOP_CUSTOMERS_SQL = f"""
SELECT customer_name, {money_sql('rev')} AS total_revenue FROM (
  SELECT c.c_name AS customer_name, SUM({NET}) AS rev
  FROM line_items l JOIN order_headers o ON l.l_orderkey = o.o_orderkey JOIN customers c ON o.o_custkey = c.c_custkey
  GROUP BY c.c_name
  ORDER BY rev DESC NULLS LAST, customer_name LIMIT 10) t
ORDER BY rev DESC NULLS LAST, customer_name
"""


def top_nations_by_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top ten nations by revenue, the model's default top-n count."""
    return sales_model(spark, tables_dir).top("total_revenue", ["nation_name"], how="inner")


TOP_NATIONS_BY_REVENUE_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY rev DESC NULLS LAST, nation_name) AS INTEGER) AS rank,
       nation_name, {money_sql('rev')} AS total_revenue FROM (
  SELECT n.n_name AS nation_name, SUM({NET}) AS rev
  FROM line_items l JOIN order_headers o ON l.l_orderkey = o.o_orderkey JOIN customers c ON o.o_custkey = c.c_custkey
  JOIN geo_nations n ON c.c_nationkey = n.n_nationkey
  GROUP BY 1) t
ORDER BY rank LIMIT 10
"""


def top_customers_by_order_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten customer names with the most orders (namesakes merge)."""
    return sales_model(spark, tables_dir).top("order_count", ["customer_name"], how="inner")


TOP_CUSTOMERS_BY_ORDER_COUNT_SQL = """
SELECT CAST(row_number() OVER (ORDER BY order_count DESC, customer_name) AS INTEGER) AS rank, customer_name, order_count FROM (
  SELECT c.c_name AS customer_name, COUNT(o.o_orderkey) AS order_count
  FROM order_headers o JOIN customers c ON o.o_custkey = c.c_custkey GROUP BY 1) t
ORDER BY rank LIMIT 10
"""


# ------------------------------------------------------------ row level
def order_status_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every order with its status code decoded (unknown codes give NULL)."""
    orders = read_table(spark, tables_dir, "order_headers")
    return orders.select("o_orderkey", "o_orderstatus", order_status_label("o_orderstatus").alias("status_label"))


ORDER_STATUS_LABELS_SQL = """
SELECT o_orderkey, o_orderstatus,
       CASE o_orderstatus WHEN 'F' THEN 'Fulfilled' WHEN 'O' THEN 'Open' WHEN 'P' THEN 'Partial' END AS status_label
FROM order_headers
"""


def line_price_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The four row-level money facts of every line, exact."""
    model = sales_model(spark, tables_dir)
    return model.rows(
        "line_items",
        [
            "l_orderkey",
            "l_linenumber",
            *[model.fact(f).expr().cast(EXACT).alias(f) for f in ("extended_price", "discount_amount", "net_price", "taxed_price")],
        ],
    )


LINE_PRICE_FACTS_SQL = f"""
SELECT l.l_orderkey, l.l_linenumber,
       CAST(l.l_extendedprice AS DECIMAL(38,6)) AS extended_price,
       CAST({DISC} AS DECIMAL(38,6)) AS discount_amount,
       CAST({NET} AS DECIMAL(38,6)) AS net_price,
       CAST({NET} * (1 + l.l_tax) AS DECIMAL(38,6)) AS taxed_price
FROM line_items l
"""


def semantic_line_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each line's net price with every dimension reachable from it.

    Parents are widened top-down (regions into nations into customers into
    orders) and joined to the lines once; hot order keys are salted.
    """
    model = sales_model(spark, tables_dir)
    return model.rows(
        "line_items",
        ["l_orderkey", "l_linenumber", model.fact("net_price").expr().cast(EXACT).alias("net_price")],
        ["order_date", "order_status", "order_priority", "customer_name", "market_segment", "nation_name", "region_name"],
    )


SEMANTIC_LINE_ROWS_SQL = f"""
SELECT l.l_orderkey, l.l_linenumber, CAST({NET} AS DECIMAL(38,6)) AS net_price,
       o.o_orderdate AS order_date, o.o_orderstatus AS order_status, o.o_orderpriority AS order_priority,
       c.c_name AS customer_name, c.c_mktsegment AS market_segment, n.n_name AS nation_name, r.r_name AS region_name
{_LINES_LEFT_TO_REGIONS}
"""


def customer_tier_by_customer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every customer's tier from its account balance."""
    customers = read_table(spark, tables_dir, "customers")
    return customers.select("c_custkey", "c_acctbal", customer_tier("c_acctbal").alias("tier"))


CUSTOMER_TIER_BY_CUSTOMER_SQL = f"SELECT c.c_custkey, c.c_acctbal, {_TIER_SQL} AS tier FROM customers c"


def customer_sales_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One profile row per customer: tier, orders, revenue, average order value, dates.

    Lines are summed per order, orders per customer, and the two
    per-customer results are joined to the customers once each.
    """
    frames = load_sales_frames(spark, tables_dir)
    orders = frames["orders"]
    per_order_rev = frames["line_items"].groupBy("l_orderkey").agg(F.sum(money.net_price()).alias("_rev"))
    rev = (
        per_order_rev.join(orders.select("o_orderkey", "o_custkey"), per_order_rev["l_orderkey"] == orders["o_orderkey"])
        .groupBy(F.col("o_custkey").alias("_ck"))
        .agg(F.sum("_rev").alias("_rev"))
    )
    per_cust = orders.groupBy(F.col("o_custkey").alias("_ok")).agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum("o_totalprice").alias("_ts"),
        F.count("o_totalprice").alias("_tn"),
        F.min("o_orderdate").alias("first_order_date"),
        F.max("o_orderdate").alias("last_order_date"),
    )
    cust = frames["customers"].select("c_custkey", "c_name", "c_acctbal")
    out = cust.join(per_cust, cust["c_custkey"] == per_cust["_ok"], "left").join(
        rev, cust["c_custkey"] == rev["_ck"], "left"
    )
    return out.select(
        "c_custkey",
        "c_name",
        customer_tier("c_acctbal").alias("tier"),
        F.coalesce(F.col("_n"), F.lit(0)).cast("bigint").alias("order_count"),
        money.round_money("_rev").alias("revenue"),
        money.exact_mean("_ts", "_tn").alias("avg_order_value"),
        "first_order_date",
        "last_order_date",
    )


CUSTOMER_SALES_PROFILE_SQL = f"""
WITH rev AS (
  SELECT o.o_custkey AS ck, SUM({NET}) AS rev
  FROM line_items l JOIN order_headers o ON l.l_orderkey = o.o_orderkey GROUP BY 1),
od AS (
  SELECT o_custkey AS ck, COUNT(*) AS n, SUM(o_totalprice) AS ts, COUNT(o_totalprice) AS tn,
         MIN(o_orderdate) AS first_order_date, MAX(o_orderdate) AS last_order_date
  FROM order_headers GROUP BY 1)
SELECT c.c_custkey, c.c_name, {_TIER_SQL} AS tier, COALESCE(od.n, 0) AS order_count,
       {money_sql('rev.rev')} AS revenue, {exact_mean_sql('od.ts', 'od.tn')} AS avg_order_value,
       od.first_order_date, od.last_order_date
FROM customers c LEFT JOIN od ON od.ck = c.c_custkey LEFT JOIN rev ON rev.ck = c.c_custkey
"""


# -------------------------------------------------------- approximations
def approx_unique_customers_by_month(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct ordering customers per order month (HyperLogLog++).

    One pass with mergeable sketches instead of a distinct shuffle; the
    estimate is capped by the group's count of customer keys, which bounds
    the distinct count from above.
    """
    orders = read_table(spark, tables_dir, "order_headers")
    return orders.groupBy(
        F.year("o_orderdate").alias("order_year"), F.month("o_orderdate").alias("order_month")
    ).agg(
        F.least(F.approx_count_distinct("o_custkey", rsd), F.count("o_custkey")).cast("bigint").alias("customer_estimate")
    )


def order_value_quantiles_by_priority(spark: SparkSession, tables_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of order totals per priority.

    ``percentile_approx`` keeps a bounded sketch per group; its rank error is
    at most ``1/accuracy`` of the group size and it returns stored values.
    """
    orders = read_table(spark, tables_dir, "order_headers").filter(F.col("o_totalprice").isNotNull())
    q = F.percentile_approx("o_totalprice", [0.5, 0.9, 0.99], accuracy)
    agg = orders.groupBy("o_orderpriority").agg(F.count(F.lit(1)).alias("order_count"), q.alias("_q"))
    money12 = T.DecimalType(12, 2)
    return agg.select(
        "o_orderpriority",
        "order_count",
        F.col("_q")[0].cast(money12).alias("p50"),
        F.col("_q")[1].cast(money12).alias("p90"),
        F.col("_q")[2].cast(money12).alias("p99"),
    )
