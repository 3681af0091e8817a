"""What drove the change of revenue, against SQL and by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest

from metricloom.jobs import change_drivers
from tests.fixtures import tiny_model
from tests.oracle import assert_same


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_drivers_match_sql(spark, request, folder):
    tables = request.getfixturevalue(folder)
    assert_same(change_drivers.revenue_change_drivers(spark, tables), tables, change_drivers.REVENUE_CHANGE_DRIVERS_SQL)


def test_drivers_of_a_year_without_a_year_before(spark, tmp_path):
    rows = change_drivers.change_drivers(tiny_model(spark), f"{tmp_path}/sums", ("region_name", "order_status")).collect()
    # 1997: 880 + 890 of Peru's customer, 8 of an unknown customer, 6.93 of a nation without region.
    assert {(r.dimension, r.value): r.revenue for r in rows} == {
        ("region_name", "AMERICA"): D("1770.00"),
        ("region_name", None): D("14.93"),
        ("order_status", "P"): D("1770.00"),
        ("order_status", "O"): D("8.00"),
        ("order_status", "o"): D("6.93"),
    }
    assert all(r.prior_revenue == 0 and r.pct_change is None and r.change == r.revenue for r in rows)
    assert sum(r.change_share for r in rows) == pytest.approx(2)


def test_the_year_before_a_leap_day_ends_in_february():
    assert change_drivers.year_before(dt.date(2024, 2, 29)) == dt.date(2023, 2, 28)
    assert change_drivers.year_before(dt.date(2025, 2, 28)) == dt.date(2024, 2, 28)
