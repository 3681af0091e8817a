"""The sales model: orders, customers, line items, nations and regions.

Relationships form one chain::

    line_items --l_orderkey--> orders --o_custkey--> customers
               --c_nationkey--> nations --n_regionkey--> regions

Facts are row-level money expressions of line items; dimensions describe
orders, customers, nations and regions; metrics are owned by the table whose
rows they aggregate.  All money is exact ``decimal``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metricloom.functions import money
from metricloom.functions.tiers import customer_tier
from metricloom.plans.semantic import (
    Dimension,
    Fact,
    Filter,
    LogicalTable,
    Metric,
    Relationship,
    SemanticModel,
)
from metricloom.sources.catalog import read_table

# Logical table name -> stored table name.
STORED = {
    "line_items": "line_items",
    "orders": "order_headers",
    "customers": "customers",
    "nations": "geo_nations",
    "regions": "geo_regions",
}

TABLES = (
    LogicalTable("orders", ("o_orderkey",)),
    LogicalTable("customers", ("c_custkey",)),
    LogicalTable("line_items", ("l_orderkey", "l_linenumber")),
    LogicalTable("nations", ("n_nationkey",), max_rows=10_000),
    LogicalTable("regions", ("r_regionkey",), max_rows=1_000),
)

RELATIONSHIPS = (
    Relationship("orders_to_customers", "orders", "o_custkey", "customers", "c_custkey"),
    Relationship("line_items_to_orders", "line_items", "l_orderkey", "orders", "o_orderkey"),
    Relationship("customers_to_nations", "customers", "c_nationkey", "nations", "n_nationkey"),
    Relationship("nations_to_regions", "nations", "n_regionkey", "regions", "r_regionkey"),
)

FACTS = (
    Fact("extended_price", "line_items", lambda: F.col("l_extendedprice")),
    Fact("discount_amount", "line_items", lambda: money.discount_amount()),
    Fact("net_price", "line_items", lambda: money.net_price()),
    Fact("taxed_price", "line_items", lambda: money.taxed_price()),
)

DIMENSIONS = (
    Dimension("customer_name", "customers", lambda: F.col("c_name"), ("client name", "account name")),
    Dimension("market_segment", "customers", lambda: F.col("c_mktsegment")),
    Dimension("customer_tier", "customers", lambda: customer_tier("c_acctbal"), ("tier",)),
    Dimension("order_date", "orders", lambda: F.col("o_orderdate")),
    Dimension("order_year", "orders", lambda: F.year("o_orderdate")),
    Dimension("order_month", "orders", lambda: F.month("o_orderdate")),
    Dimension("order_status", "orders", lambda: F.col("o_orderstatus")),
    Dimension("order_priority", "orders", lambda: F.col("o_orderpriority")),
    Dimension("nation_name", "nations", lambda: F.col("n_name")),
    Dimension("region_name", "regions", lambda: F.col("r_name")),
)

METRICS = (
    Metric("total_revenue", "line_items", "sum", lambda: money.net_price(), money=True),
    Metric("order_count", "orders", "count", lambda: F.col("o_orderkey")),
    Metric("average_order_value", "orders", "avg", lambda: F.col("o_totalprice"), money=True),
    Metric("customer_count", "customers", "count", lambda: F.col("c_custkey")),
    Metric("total_discount", "line_items", "sum", lambda: money.discount_amount(), money=True),
    Metric("avg_line_price", "line_items", "avg", lambda: F.col("l_extendedprice"), money=True),
    Metric("line_count", "line_items", "count", lambda: F.col("l_orderkey")),
    Metric("total_taxed_revenue", "line_items", "sum", lambda: money.taxed_price(), money=True),
)


def load_sales_frames(spark: SparkSession, base_dir: str) -> dict[str, DataFrame]:
    """The five sales tables of ``base_dir`` by logical name, typed as declared."""
    return {logical: read_table(spark, base_dir, stored) for logical, stored in STORED.items()}


def sales_model(spark: SparkSession, base_dir: str, frames: dict[str, DataFrame] | None = None) -> SemanticModel:
    """The sales model over the tables in ``base_dir`` (or over given frames)."""
    return SemanticModel(
        TABLES,
        frames or load_sales_frames(spark, base_dir),
        RELATIONSHIPS,
        FACTS,
        DIMENSIONS,
        METRICS,
    )


def dated_orders() -> list[Filter]:
    """Orders that exist and carry an order date."""
    return [Filter("orders", lambda: F.col("o_orderdate").isNotNull(), "dated")]


def order_date_range(start: str | dt.date | None = None, end: str | dt.date | None = None) -> list[Filter]:
    """Orders placed on or after ``start`` and before ``end``; no bound means all.

    Written as a range on the stored date so the predicate reaches the
    Parquet scan (``year(d) = y`` would not).
    """
    out = []
    if start is not None:
        s = dt.date.fromisoformat(start) if isinstance(start, str) else start
        out.append(Filter("orders", lambda: F.col("o_orderdate") >= F.lit(s), f"order_date >= {s}"))
    if end is not None:
        e = dt.date.fromisoformat(end) if isinstance(end, str) else end
        out.append(Filter("orders", lambda: F.col("o_orderdate") < F.lit(e), f"order_date < {e}"))
    return out
