"""Period comparisons of sales metrics: month over month, year over year."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from metricloom.jobs._sql import NET, money_sql
from metricloom.operators.periods import compare_periods, year_over_year
from metricloom.plans.sales import dated_orders, sales_model


def monthly_revenue_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue per calendar month with the previous month's revenue and % change."""
    model = sales_model(spark, tables_dir)
    return compare_periods(
        model, "total_revenue", "month", where=dated_orders(), value_name="revenue", prior_name="prior_revenue"
    )


_MONTHLY_REVENUE = f"""
SELECT CAST(year(o.o_orderdate) AS INTEGER) AS y, CAST(month(o.o_orderdate) AS INTEGER) AS m,
       year(o.o_orderdate) * 12 + month(o.o_orderdate) - 1 AS p, SUM({NET}) AS v
FROM line_items l JOIN order_headers o ON l.l_orderkey = o.o_orderkey
WHERE o.o_orderdate IS NOT NULL GROUP BY 1, 2, 3"""

_PCT = "CASE WHEN b.v IS NOT NULL AND b.v <> 0 THEN CAST(a.v - b.v AS DOUBLE) / CAST(b.v AS DOUBLE) * 100 END"

MONTHLY_REVENUE_CHANGE_SQL = f"""
WITH t AS ({_MONTHLY_REVENUE})
SELECT a.y AS order_year, a.m AS order_month, {money_sql('a.v')} AS revenue, {money_sql('b.v')} AS prior_revenue,
       {_PCT} AS pct_change
FROM t a LEFT JOIN t b ON b.p = a.p - 1
"""


def monthly_order_count_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders per calendar month with the previous month's count and % change."""
    model = sales_model(spark, tables_dir)
    return compare_periods(
        model, "order_count", "month", where=dated_orders(), value_name="order_count", prior_name="prior_count"
    )


MONTHLY_ORDER_COUNT_CHANGE_SQL = f"""
WITH t AS (
  SELECT CAST(year(o_orderdate) AS INTEGER) AS y, CAST(month(o_orderdate) AS INTEGER) AS m,
         year(o_orderdate) * 12 + month(o_orderdate) - 1 AS p, COUNT(o_orderkey) AS v
  FROM order_headers WHERE o_orderdate IS NOT NULL GROUP BY 1, 2, 3)
SELECT a.y AS order_year, a.m AS order_month, a.v AS order_count, b.v AS prior_count, {_PCT} AS pct_change
FROM t a LEFT JOIN t b ON b.p = a.p - 1
"""


def segment_revenue_year_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue per market segment and year against the segment's previous year."""
    model = sales_model(spark, tables_dir)
    return compare_periods(
        model,
        "total_revenue",
        "year",
        by=["market_segment"],
        where=dated_orders(),
        value_name="revenue",
        prior_name="prior_revenue",
    )


SEGMENT_REVENUE_YEAR_CHANGE_SQL = f"""
WITH t AS (
  SELECT c.c_mktsegment AS s, CAST(year(o.o_orderdate) AS INTEGER) AS y, SUM({NET}) AS v
  FROM line_items l JOIN order_headers o ON l.l_orderkey = o.o_orderkey
  LEFT JOIN customers c ON o.o_custkey = c.c_custkey
  WHERE o.o_orderdate IS NOT NULL GROUP BY 1, 2)
SELECT a.s AS market_segment, a.y AS order_year, {money_sql('a.v')} AS revenue, {money_sql('b.v')} AS prior_revenue,
       {_PCT} AS pct_change
FROM t a LEFT JOIN t b ON b.s IS NOT DISTINCT FROM a.s AND b.y = a.y - 1
"""


def revenue_year_over_year(spark: SparkSession, tables_dir: str, year: int | None = None) -> DataFrame:
    """Sample question 'compare revenue this year vs last year'."""
    model = sales_model(spark, tables_dir)
    return year_over_year(model, "total_revenue", year, where=dated_orders())


REVENUE_YEAR_OVER_YEAR_SQL = f"""
WITH t AS (
  SELECT CAST(year(o.o_orderdate) AS INTEGER) AS y, SUM({NET}) AS v
  FROM line_items l JOIN order_headers o ON l.l_orderkey = o.o_orderkey
  WHERE o.o_orderdate IS NOT NULL GROUP BY 1)
SELECT a.y AS order_year, {money_sql('a.v')} AS revenue, {money_sql('b.v')} AS prior_revenue, {_PCT} AS pct_change
FROM t a LEFT JOIN t b ON b.y = a.y - 1
WHERE a.y = (SELECT MAX(y) FROM t)
"""


def period_metric_comparison(
    spark: SparkSession,
    tables_dir: str,
    metric: str = "average_order_value",
    grain: str = "year",
    by: tuple[str, ...] = ("region_name",),
) -> DataFrame:
    """Any metric at year or month grain against the previous period, by dimensions.

    The defaults compare the average order value per customer region year
    over year.
    """
    model = sales_model(spark, tables_dir)
    return compare_periods(model, metric, grain, by=by, where=dated_orders())
