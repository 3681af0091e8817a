"""Customer counts from daily summaries against exact counts."""

from __future__ import annotations

import datetime as dt

from metricloom.jobs import customer_counts
from tests.oracle import duck_rows

EXACT_SQL = """
WITH o AS (
  SELECT o.o_custkey, o.o_orderdate AS d, r.r_name AS region_name FROM order_headers o
  LEFT JOIN customers c ON o.o_custkey = c.c_custkey LEFT JOIN geo_nations n ON c.c_nationkey = n.n_nationkey
  LEFT JOIN geo_regions r ON n.n_regionkey = r.r_regionkey)
SELECT g.grain, CAST(CASE g.grain WHEN 'day' THEN d ELSE date_trunc(g.grain, d) END AS DATE) AS period_start, region_name,
       COUNT(DISTINCT o_custkey) AS customers
FROM o CROSS JOIN (VALUES ('day'), ('month'), ('year')) g(grain) GROUP BY 1, 2, 3
"""


def test_estimates_are_close_for_every_period(spark, sf001):
    got = {tuple(r)[:3]: r.customer_estimate for r in customer_counts.unique_customers_any_period(spark, sf001).collect()}
    exact = {r[:3]: r[3] for r in duck_rows(sf001, EXACT_SQL)[1]}
    assert got.keys() == exact.keys()
    assert all(abs(got[k] - n) <= max(2, 0.05 * n) for k, n in exact.items())


def test_a_new_day_leaves_other_days_alone(spark, tmp_path):
    orders = "o_custkey long, order_date date, region_name string"
    day = [dt.date(2024, 1, 31), dt.date(2024, 2, 1), None]
    first = spark.createDataFrame([(1, day[0], "ASIA"), (2, day[0], "ASIA"), (3, day[2], None)], orders)
    customer_counts.summarize_days(first, f"{tmp_path}/days")
    files = {p: p.stat().st_mtime_ns for p in tmp_path.rglob("*.parquet")}
    second = spark.createDataFrame([(2, day[1], "ASIA"), (4, day[1], "ASIA")], orders)
    for _ in range(2):  # summarized twice
        days = customer_counts.summarize_days(second, f"{tmp_path}/days")
    assert all(p.stat().st_mtime_ns == t for p, t in files.items())
    got = {tuple(r)[:3]: r.customer_estimate for r in customer_counts.customers_by_period(days).collect()}
    assert got[("year", dt.date(2024, 1, 1), "ASIA")] == 3
    assert got[("month", dt.date(2024, 2, 1), "ASIA")] == 2
    assert got[("day", None, None)] == got[("year", None, None)] == 1
    assert len(got) == 8
