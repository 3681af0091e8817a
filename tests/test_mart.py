"""The sales mart on hand-made rows for every status, and its stored layout.

All names and amounts are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import uuid
from decimal import Decimal as D

import pytest

from metricloom.jobs import mart
from metricloom.sources.catalog import TABLES
from tests.fixtures import LOGICAL
from tests.oracle import assert_same

DAY = dt.date(2024, 1, 2)


def line(order, number, discount="0.10", price="100.00"):
    return (order, number, D("1"), D(price), None if discount is None else D(discount), D("0"), "N", "O", DAY)


ROWS = {
    "geo_regions": [(0, "AFRICA")],
    "geo_nations": [(0, "KENYA", 0), (1, "NOWHERE", 9)],
    "customers": [(1, "Acme", 0, None, " building "), (2, "Far", 1, None, "RETAIL"), (3, "Lost", None, None, None)],
    "order_headers": [
        (10, 1, " o", None, DAY, "2-HIGH"),
        (11, 9, "X", None, DAY, None),
        (12, 2, "F", None, DAY, None),
        (13, 3, "F", None, DAY, None),
        (14, 1, "F", None, None, None),
    ],
    "line_items": [
        line(10, 1), line(10, 1),  # delivered twice
        line(10, 2), line(10, 2, "0.05"),  # a correction
        line(10, 3, None),
        line(11, 1), line(12, 1), line(13, 1), line(14, 1), line(77, 1),
        line(77, 2), line(77, 2, price="5.00"),
    ],
}
EXPECTED = [
    (10, 1, "clean"), (10, 2, "conflicting_key"), (10, 2, "conflicting_key"), (10, 3, "missing_value"),
    (11, 1, "missing_customer"), (12, 1, "missing_region"), (13, 1, "missing_region"), (14, 1, "missing_value"),
    (77, 1, "missing_order"), (77, 2, "conflicting_key"), (77, 2, "conflicting_key"),
]


def built(spark, folder, rows_per_task=mart.ROWS_PER_TASK, times=1):
    frames = {logical: spark.createDataFrame(ROWS[stored] * (times if stored == "line_items" else 1), TABLES[stored].schema) for logical, stored in LOGICAL.items()}
    return mart.SalesMart(spark, f"mart_{uuid.uuid4().hex[:8]}", str(folder)).build(frames, rows_per_task)


@pytest.mark.parametrize("rows_per_task, times", [(mart.ROWS_PER_TASK, 1), (2, 1), (mart.ROWS_PER_TASK, 3)])
def test_each_line_gets_the_first_status_that_applies(spark, tmp_path, rows_per_task, times):
    made = built(spark, tmp_path, rows_per_task, times)
    assert sorted((r.l_orderkey, r.l_linenumber, r.status) for r in made.rows().collect()) == EXPECTED
    clean = spark.table(made.name).collect()
    assert [tuple(r) for r in clean] == [
        (10, 1, D("90.000000"), DAY, "O", "2-HIGH", "Acme", "BUILDING", "KENYA", "AFRICA", "clean")
    ]
    far = spark.table(f"{made.name}_quarantine").where("l_orderkey = 12").first()
    assert (far.customer_name, far.market_segment, far.nation_name, far.region_name) == ("Far", None, "NOWHERE", None)


def test_stored_lines_and_orders_join_without_a_shuffle(spark, tmp_path):
    made = built(spark, tmp_path)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = made.judged_lines()._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert "SortMergeJoin" in plan and "Exchange" not in plan


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_mart_matches_sql(spark, request, folder):
    tables = request.getfixturevalue(folder)
    assert_same(mart.sales_mart_build(spark, tables), tables, mart.SALES_MART_BUILD_SQL)
