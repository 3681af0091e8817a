"""The sales mart: cleaned lines with their order, customer, nation and region, stored to query from.

Lines and orders are first stored in buckets by order key, so that they join, and
lines of one key meet, without another shuffle.  An order with very many lines
is spread over several buckets by line number, and stored in each of them.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from metricloom.functions.money import net_price
from metricloom.jobs._sql import NET
from metricloom.jobs.quality import MARKET_SEGMENTS, ORDER_STATUSES
from metricloom.operators.skew import ROWS_PER_TASK, hot_keys, salted_join
from metricloom.plans.sales import load_sales_frames
from metricloom.runtime import fresh_dir

MART_COLUMNS = (
    "l_orderkey", "l_linenumber", "net_price", "order_date", "order_status", "order_priority",
    "customer_name", "market_segment", "nation_name", "region_name", "status",
)
BUCKET = ("l_orderkey", "part")


def tidy_code(column: str, accepted: tuple[str, ...]) -> Column:
    """The code upper-cased and without surrounding spaces, or NULL if it is not an accepted one."""
    code = F.upper(F.trim(column))
    return F.when(code.isin(*accepted), code)


@dataclass(frozen=True)
class SalesMart:
    """Catalog tables of a mart called ``name``, with their files below ``base``.

    ``{name}_lines`` and ``{name}_orders`` hold the distinct lines and the
    orders with all that is known of them, ``{name}`` the clean lines and
    ``{name}_quarantine`` all others with their ``status``.
    """

    spark: SparkSession
    name: str
    base: str

    def _store(self, df: DataFrame, table: str, buckets: int) -> DataFrame:
        # Dealt like the buckets, so that each bucket becomes one file.
        writer = df.repartition(buckets, *BUCKET).write.format("parquet").bucketBy(buckets, *BUCKET).sortBy(*BUCKET)
        writer.option("path", f"{self.base}/{table}").saveAsTable(table)
        return self.spark.table(table)

    def build(self, frames: dict[str, DataFrame], rows_per_task: int = ROWS_PER_TASK) -> "SalesMart":
        """Write the mart from the sales tables, given by logical name."""
        lines = frames["line_items"].distinct()
        hot = F.broadcast(hot_keys(frames["line_items"], "l_orderkey", rows_per_task))  # at most one for each full task
        buckets = max(8, -(-frames["line_items"].count() // rows_per_task))

        part = F.coalesce(F.pmod(F.xxhash64("l_linenumber"), F.col("_salts")).cast("int"), F.lit(0))
        dealt = lines.join(hot, F.col("l_orderkey") == F.col("_hk"), "left").withColumn("part", part).drop("_hk", "_salts")
        self._store(dealt, f"{self.name}_lines", buckets)

        parts = F.explode(F.sequence(F.lit(0), F.coalesce(F.col("_salts"), F.lit(1)) - 1))
        placed = placed_orders(frames).withColumnRenamed("o_orderkey", "l_orderkey")
        placed = placed.join(hot, F.col("l_orderkey") == F.col("_hk"), "left").withColumn("part", parts).drop("_hk", "_salts")
        self._store(placed, f"{self.name}_orders", buckets)

        judged = self.judged_lines()
        for table, rows in ((self.name, judged.where("status = 'clean'")), (f"{self.name}_quarantine", judged.where("status <> 'clean'"))):
            rows.write.format("parquet").option("path", f"{self.base}/{table}").saveAsTable(table)
        return self

    def judged_lines(self) -> DataFrame:
        """Every stored line with its order's data and its ``status``, the first rule that it breaks or ``clean``."""
        lines, orders = self.spark.table(f"{self.name}_lines"), self.spark.table(f"{self.name}_orders")
        versions = F.count("*").over(Window.partitionBy(*BUCKET, "l_linenumber"))
        keyed = F.col("l_orderkey").isNotNull() & F.col("l_linenumber").isNotNull()
        status = (
            F.when(keyed & (F.col("versions") > 1), "conflicting_key")
            .when(F.col("has_customer").isNull(), "missing_order")
            .when(~F.col("has_customer"), "missing_customer")
            .when(~F.col("has_region"), "missing_region")
            .when(F.col("l_discount").isNull() | F.col("order_date").isNull(), "missing_value")
            .otherwise("clean")
        )
        joined = lines.withColumn("versions", versions).join(orders, list(BUCKET), "left")
        return joined.withColumns({"net_price": net_price().cast("decimal(38,6)"), "status": status}).select(*MART_COLUMNS)

    def rows(self) -> DataFrame:
        """The stored mart and its quarantine together."""
        return self.spark.table(self.name).unionByName(self.spark.table(f"{self.name}_quarantine"))


def placed_orders(frames: dict[str, DataFrame]) -> DataFrame:
    """Orders with tidy codes and their customer, nation and region as far as these are known."""
    regions = F.broadcast(frames["regions"].select("r_regionkey", F.col("r_name").alias("region_name"), F.lit(True).alias("has_region")))
    nations = frames["nations"].select("n_nationkey", "n_regionkey", F.col("n_name").alias("nation_name"))
    nations = F.broadcast(nations.join(regions, F.col("n_regionkey") == F.col("r_regionkey"), "left"))
    customers = frames["customers"].select(
        "c_custkey", "c_nationkey", F.col("c_name").alias("customer_name"),
        tidy_code("c_mktsegment", MARKET_SEGMENTS).alias("market_segment"), F.lit(True).alias("has_customer"),
    )
    customers = customers.join(nations, F.col("c_nationkey") == F.col("n_nationkey"), "left")
    orders = frames["orders"].select(
        "o_orderkey", "o_custkey", F.col("o_orderdate").alias("order_date"),
        tidy_code("o_orderstatus", ORDER_STATUSES).alias("order_status"), F.col("o_orderpriority").alias("order_priority"),
    )
    known = {c: F.coalesce(c, F.lit(False)) for c in ("has_customer", "has_region")}
    kept = ["o_orderkey", "order_date", "order_status", "order_priority", "customer_name", "market_segment", "nation_name", "region_name"]
    return salted_join(orders, customers, "o_custkey", "c_custkey").withColumns(known).select(*kept, *known)


def sales_mart_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the sales mart and its quarantine as stored tables and return the rows of both."""
    mart = SalesMart(spark, f"sales_mart_{uuid.uuid4().hex[:12]}", fresh_dir(spark, "sales_mart"))
    return mart.build(load_sales_frames(spark, tables_dir)).rows()


def _tidy_sql(column: str, accepted: tuple[str, ...]) -> str:
    return f"CASE WHEN upper(trim({column})) IN {accepted} THEN upper(trim({column})) END"


SALES_MART_BUILD_SQL = f"""
WITH l AS (SELECT DISTINCT * FROM line_items),
k AS (SELECT *, COUNT(*) OVER (PARTITION BY l_orderkey, l_linenumber) AS versions FROM l)
SELECT l.l_orderkey, l.l_linenumber, CAST({NET} AS DECIMAL(38,6)) AS net_price, o.o_orderdate AS order_date,
       {_tidy_sql('o.o_orderstatus', ORDER_STATUSES)} AS order_status, o.o_orderpriority AS order_priority,
       c.c_name AS customer_name, {_tidy_sql('c.c_mktsegment', MARKET_SEGMENTS)} AS market_segment,
       n.n_name AS nation_name, r.r_name AS region_name,
       CASE WHEN l.versions > 1 AND l.l_orderkey IS NOT NULL AND l.l_linenumber IS NOT NULL THEN 'conflicting_key'
            WHEN o.o_orderkey IS NULL THEN 'missing_order' WHEN c.c_custkey IS NULL THEN 'missing_customer'
            WHEN r.r_regionkey IS NULL THEN 'missing_region'
            WHEN l.l_discount IS NULL OR o.o_orderdate IS NULL THEN 'missing_value' ELSE 'clean' END AS status
FROM k l LEFT JOIN order_headers o ON l.l_orderkey = o.o_orderkey LEFT JOIN customers c ON o.o_custkey = c.c_custkey
LEFT JOIN geo_nations n ON c.c_nationkey = n.n_nationkey LEFT JOIN geo_regions r ON n.n_regionkey = r.r_regionkey
"""
