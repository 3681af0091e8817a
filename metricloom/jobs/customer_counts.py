"""Distinct ordering customers of any period, estimated from stored daily summaries.

A summary is a HyperLogLog sketch of the customers that ordered on one day in
one region.  Sketches of days merge into those of months and years without
counting a customer twice, so dashboards never read the orders again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metricloom.plans.sales import sales_model
from metricloom.runtime import fresh_dir

SKETCH_BITS = 14  # 2**14 registers: a standard error below 1%


def summarize_days(orders: DataFrame, path: str) -> DataFrame:
    """Write the summaries of the days in ``orders(o_custkey, order_date, region_name)`` and return all that are stored.

    Each day has a folder of its own; folders of other days stay as they are.
    Summarizing a day again replaces its summaries.
    """
    sketch = F.hll_sketch_agg("o_custkey", F.lit(SKETCH_BITS)).alias("customers")
    days = orders.groupBy("order_date", "region_name").agg(sketch)
    writer = days.repartition("order_date").write.partitionBy("order_date").mode("overwrite")
    writer.option("partitionOverwriteMode", "dynamic").parquet(path)
    return read_days(orders.sparkSession, path)


def read_days(spark: SparkSession, path: str) -> DataFrame:
    """The stored summaries: ``region_name, customers, order_date``."""
    return spark.read.schema("region_name string, customers binary, order_date date").parquet(path)


def customers_by_period(days: DataFrame) -> DataFrame:
    """Estimated customers per day, month and year: ``grain, period_start, region_name, customer_estimate``."""
    starts = {"day": F.col("order_date"), "month": F.trunc("order_date", "month"), "year": F.trunc("order_date", "year")}
    periods = F.explode(F.array(*[F.struct(F.lit(g).alias("grain"), start.alias("period_start")) for g, start in starts.items()]))
    merged = days.select(periods.alias("p"), "region_name", "customers").groupBy("p.grain", "p.period_start", "region_name")
    return merged.agg(F.hll_sketch_estimate(F.hll_union_agg("customers")).alias("customer_estimate"))


def unique_customers_any_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct ordering customers per region for every day, month and year."""
    orders = sales_model(spark, tables_dir).rows("orders", ["o_custkey"], ["order_date", "region_name"])
    return customers_by_period(summarize_days(orders, f"{fresh_dir(spark, 'customer_days')}/days"))
