"""Sales jobs against their reference SQL, on clean and on dirty tables."""

from __future__ import annotations

import pytest

from metricloom.jobs import sales
from tests.oracle import assert_same

ORDERED = {"revenue_by_region", "revenue_by_region_formatted", "top_customers", "top_nations_by_revenue", "top_customers_by_order_count"}

JOBS = [
    name
    for name in dir(sales)
    if name.endswith("_SQL") and callable(getattr(sales, name[: -len("_SQL")].lower(), None))
]


@pytest.mark.parametrize("const", JOBS)
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_job_matches_sql(spark, request, folder, const):
    tables = request.getfixturevalue(folder)
    name = const[: -len("_SQL")].lower()
    df = getattr(sales, name)(spark, tables)
    assert_same(df, tables, getattr(sales, const), ordered=name in ORDERED)


PERIOD_JOBS = ["monthly_revenue_change", "monthly_order_count_change", "segment_revenue_year_change", "revenue_year_over_year"]


@pytest.mark.parametrize("name", PERIOD_JOBS)
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_period_job_matches_sql(spark, request, folder, name):
    from metricloom.jobs import periods

    tables = request.getfixturevalue(folder)
    df = getattr(periods, name)(spark, tables)
    assert_same(df, tables, getattr(periods, name.upper() + "_SQL"))


def test_period_comparison_gap_gives_null(spark):
    """A gap between periods and a zero prior both give a NULL change."""
    from pyspark.sql import functions as F

    from metricloom.operators.periods import compare_periods
    from tests.fixtures import tiny_model

    model = tiny_model(spark)
    out = compare_periods(model, "order_count", "year", where=[]).orderBy("order_year").collect()
    by_year = {r["order_year"]: r for r in out}
    assert by_year[1995]["prior_order_count"] is None
    assert by_year[1997]["prior_order_count"] is None
    assert by_year[1997]["pct_change"] is None


def test_period_comparison_generic(spark, sf001):
    from metricloom.jobs import periods

    df = periods.period_metric_comparison(spark, sf001)
    assert df.columns == ["region_name", "order_year", "average_order_value", "prior_average_order_value", "pct_change"]
    assert df.count() > 0
