"""Period-over-period comparisons of a model metric.

A metric is computed per period (year, or calendar month) and optional
dimensions; each row is joined to the row of the immediately preceding
period with the same dimension values.  A gap yields NULL rather than a
comparison with an older period.  The join runs over the aggregated rows,
keyed on the dimensions, so no window gathers all periods in one task.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metricloom.functions.money import pct_change, round_money
from metricloom.plans.semantic import Filter, SemanticModel

GRAINS = {"year": ("order_year",), "month": ("order_year", "order_month")}


def _period_no(grain: str):
    if grain == "year":
        return F.col("order_year")
    return F.col("order_year") * 12 + F.col("order_month") - 1


def compare_periods(
    model: SemanticModel,
    metric: str,
    grain: str = "month",
    by: Sequence[str] = (),
    where: Iterable[Filter] = (),
    prior_name: str | None = None,
    value_name: str | None = None,
    round_to: int | None = 2,
    how: str = "left",
) -> DataFrame:
    """``metric`` per period with the previous period's value and the % change.

    Periods come from the order date; rows without a period are left out.
    ``pct_change`` is computed from exact values and is NULL when the prior
    value is NULL or zero.
    """
    if grain not in GRAINS:
        raise ValueError(f"grain must be one of {sorted(GRAINS)}")
    m = model.metric(metric)
    dims = [model.dimension(d).name for d in by]
    period_cols = list(GRAINS[grain])
    value_name = value_name or m.name
    prior_name = prior_name or f"prior_{value_name}"
    base = model.query([m.name], dims + period_cols, where=where, how=how, round_to=None)
    base = base.filter(F.col("order_year").isNotNull()).withColumn("_p", _period_no(grain))
    prior = base.select(*[F.col(d).alias(f"_b_{d}") for d in dims], (F.col("_p") + 1).alias("_pp"), F.col(m.name).alias("_prior"))
    cond = base["_p"] == prior["_pp"]
    for d in dims:
        cond = cond & base[d].eqNullSafe(prior[f"_b_{d}"])
    joined = base.join(prior, cond, "left")
    money_out = m.money and round_to is not None
    value = round_money(m.name, round_to) if money_out else F.col(m.name)
    prior_v = round_money("_prior", round_to) if money_out else F.col("_prior")
    return joined.select(
        *dims,
        *[F.col(c).cast("int").alias(c) for c in period_cols],
        value.alias(value_name),
        prior_v.alias(prior_name),
        pct_change(F.col(m.name), F.col("_prior")).alias("pct_change"),
    )


def year_over_year(
    model: SemanticModel,
    metric: str = "total_revenue",
    year: int | None = None,
    where: Iterable[Filter] = (),
    value_name: str = "revenue",
    prior_name: str = "prior_revenue",
    round_to: int | None = 2,
) -> DataFrame:
    """One row: ``metric`` for ``year`` against the year before.

    Without ``year`` the latest year that has rows of the metric's table is
    used; a partial latest year is compared as it is.
    """
    m = model.metric(metric)
    counts = [x.name for x in model.metrics.values() if x.table == m.table and x.agg == "count"]
    asked = [m.name] + [c for c in counts[:1] if c != m.name]
    yearly = model.query(asked, ["order_year"], where=where, round_to=None).filter(F.col("order_year").isNotNull())
    # One row per calendar year is left, so both years are picked in one pass over the sales tables.
    by_year = F.map_from_entries(F.collect_list(F.struct(F.col("order_year").cast("int"), F.col(m.name))))
    target = F.max("order_year") if year is None else F.lit(year)
    out = yearly.agg(target.cast("int").alias("order_year"), by_year.alias("_by_year")).select(
        "order_year",
        F.try_element_at("_by_year", F.col("order_year")).alias("_v"),
        F.try_element_at("_by_year", F.col("order_year") - 1).alias("_prior"),
    )
    money_out = m.money and round_to is not None
    return out.select(
        F.col("order_year").cast("int").alias("order_year"),
        (round_money("_v", round_to) if money_out else F.col("_v")).alias(value_name),
        (round_money("_prior", round_to) if money_out else F.col("_prior")).alias(prior_name),
        pct_change(F.col("_v"), F.col("_prior")).alias("pct_change"),
    )
