"""What drove the change of revenue against last year.

The current year runs up to the latest order date that has lines, and last year
up to the same month and day.  Both are summed once per combination of all
dimensions and stored; each dimension is then added up from these few rows.
"""

from __future__ import annotations

import calendar
import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metricloom.functions.money import pct_change, round_money
from metricloom.jobs._sql import NET, money_sql
from metricloom.plans.sales import dated_orders, sales_model
from metricloom.plans.semantic import Filter, SemanticModel
from metricloom.runtime import fresh_dir

DRIVERS = ("customer_name", "market_segment", "order_priority", "order_status", "nation_name", "region_name")


def year_before(day: dt.date) -> dt.date:
    """The same month and day a year earlier; 28 February for a leap day."""
    last = calendar.monthrange(day.year - 1, day.month)[1]
    return day.replace(year=day.year - 1, day=min(day.day, last))


def _to_date(last: dt.date) -> Filter:
    """Orders of the year of ``last`` and of the year before, both up to that day."""
    spans = [(dt.date(d.year, 1, 1), d) for d in (last, year_before(last))]

    def within():
        (a, b), (c, d) = spans
        return F.col("o_orderdate").between(a, b) | F.col("o_orderdate").between(c, d)

    return Filter("orders", within, f"year to {last:%m-%d}")


def change_drivers(model: SemanticModel, work: str, dimensions: tuple[str, ...] = DRIVERS) -> DataFrame:
    """Revenue, last year's revenue and its change for every value of each of ``dimensions``.

    Intermediate sums are written to the unused folder ``work``.  A value that
    is missing, or whose link is, is NULL.  Without dated lines there are no rows.
    """
    days = model.query(["line_count"], ["order_date"], where=dated_orders()).where("line_count > 0")
    last = days.agg(F.max("order_date")).first()[0] or dt.date(1970, 1, 1)
    sums = model.query(["total_revenue"], [*dimensions, "order_year"], where=[_to_date(last)], round_to=None)
    sums.write.parquet(work)
    sums = model.frames["orders"].sparkSession.read.parquet(work)
    of_year = lambda year: F.coalesce(F.sum(F.when(F.col("order_year") == year, F.col("total_revenue"))), F.lit(0))
    both = [of_year(last.year).alias("now"), of_year(last.year - 1).alias("before")]
    total = sums.agg(*both).select(F.col("now") - F.col("before")).first()[0]
    pairs = F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(d).cast("string").alias("value")) for d in dimensions])
    by_value = sums.withColumn("at", F.explode(pairs)).groupBy("at").agg(*both)
    change = F.col("now") - F.col("before")
    share = change.cast("double") / F.lit(float(total)) if total else F.lit(None).cast("double")
    return by_value.select(
        "at.dimension",
        "at.value",
        round_money("now").alias("revenue"),
        round_money("before").alias("prior_revenue"),
        round_money(change).alias("change"),
        pct_change(F.col("now"), F.col("before")).alias("pct_change"),
        share.alias("change_share"),
    )


def revenue_change_drivers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers, segments, priorities, statuses, nations and regions behind this year's change of revenue."""
    return change_drivers(sales_model(spark, tables_dir), fresh_dir(spark, "change_drivers"))


_VALUES = {
    "customer_name": "c.c_name",
    "market_segment": "c.c_mktsegment",
    "order_priority": "o.o_orderpriority",
    "order_status": "o.o_orderstatus",
    "nation_name": "n.n_name",
    "region_name": "r.r_name",
}
REVENUE_CHANGE_DRIVERS_SQL = f"""
WITH lines AS (
  SELECT {", ".join(f"{v} AS {k}" for k, v in _VALUES.items())}, o.o_orderdate AS day, {NET} AS net
  FROM line_items l JOIN order_headers o ON l.l_orderkey = o.o_orderkey
  LEFT JOIN customers c ON o.o_custkey = c.c_custkey
  LEFT JOIN geo_nations n ON c.c_nationkey = n.n_nationkey
  LEFT JOIN geo_regions r ON n.n_regionkey = r.r_regionkey
  WHERE o.o_orderdate IS NOT NULL),
last AS (SELECT MAX(day) AS d FROM lines),
cut AS (
  SELECT lines.*, year(day) = year(d) AS is_now FROM lines, last
  WHERE year(day) = year(d) OR (year(day) = year(d) - 1 AND day <= d - INTERVAL 1 YEAR)),
sides AS ({" UNION ALL ".join(f"SELECT '{k}' AS dimension, {k} AS value, is_now, net FROM cut" for k in _VALUES)}),
t AS (
  SELECT dimension, value, COALESCE(SUM(net) FILTER (is_now), 0) AS a, COALESCE(SUM(net) FILTER (NOT is_now), 0) AS b
  FROM sides GROUP BY 1, 2),
whole AS (SELECT SUM(a - b) AS change FROM t WHERE dimension = 'region_name')
SELECT dimension, value, {money_sql("a")} AS revenue, {money_sql("b")} AS prior_revenue, {money_sql("(a - b)")} AS change,
       CASE WHEN b <> 0 THEN CAST(a - b AS DOUBLE) / CAST(b AS DOUBLE) * 100 END AS pct_change,
       CASE WHEN whole.change <> 0 THEN CAST(a - b AS DOUBLE) / CAST(whole.change AS DOUBLE) END AS change_share
FROM t, whole
"""
