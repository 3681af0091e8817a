"""Declared schemas of the sales and knowledge-base tables.

A :class:`TableSpec` carries what a warehouse table declaration carries:
column types, required columns, maximum string lengths, defaults and the
primary key.  Parquet stores none of the constraints, so they are checked by
:mod:`metricloom.operators.checks` and enforced by the loaders.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MONEY = T.DecimalType(12, 2)


@dataclass(frozen=True)
class ColumnSpec:
    name: str
    dtype: T.DataType
    required: bool = False
    max_length: int | None = None
    default: str | None = None  # a Spark SQL expression, e.g. "localtimestamp()"


@dataclass(frozen=True)
class TableSpec:
    name: str
    columns: tuple[ColumnSpec, ...]
    keys: tuple[str, ...] = ()
    max_rows: int | None = None  # set for reference tables whose size does not grow

    @property
    def column_names(self) -> list[str]:
        return [c.name for c in self.columns]

    def column(self, name: str) -> ColumnSpec:
        for c in self.columns:
            if c.name == name:
                return c
        raise KeyError(f"{self.name} has no column {name}")

    @property
    def schema(self) -> T.StructType:
        return T.StructType(
            [T.StructField(c.name, c.dtype, not c.required) for c in self.columns]
        )

    def conform(self, df: DataFrame) -> DataFrame:
        """Cast ``df`` to the declared columns, in declared order.

        A declared column missing from ``df`` takes its default, or NULL.
        Casts that are already satisfied are removed by the optimizer.
        """
        present = set(df.columns)
        cols = []
        for c in self.columns:
            if c.name in present:
                src = F.col(c.name)
            elif c.default is not None:
                src = F.expr(c.default)
            else:
                src = F.lit(None)
            cols.append(src.cast(c.dtype).alias(c.name))
        return df.select(*cols)


def _c(name, dtype, **kw) -> ColumnSpec:
    return ColumnSpec(name, dtype, **kw)


REGIONS = TableSpec(
    "geo_regions",
    (_c("r_regionkey", T.IntegerType(), required=True), _c("r_name", T.StringType())),
    keys=("r_regionkey",),
    max_rows=1000,
)
NATIONS = TableSpec(
    "geo_nations",
    (
        _c("n_nationkey", T.IntegerType(), required=True),
        _c("n_name", T.StringType()),
        _c("n_regionkey", T.IntegerType()),
    ),
    keys=("n_nationkey",),
    max_rows=10000,
)
CUSTOMERS = TableSpec(
    "customers",
    (
        _c("c_custkey", T.LongType(), required=True),
        _c("c_name", T.StringType()),
        _c("c_nationkey", T.IntegerType()),
        _c("c_acctbal", MONEY),
        _c("c_mktsegment", T.StringType()),
    ),
    keys=("c_custkey",),
)
ORDERS = TableSpec(
    "order_headers",
    (
        _c("o_orderkey", T.LongType(), required=True),
        _c("o_custkey", T.LongType()),
        _c("o_orderstatus", T.StringType()),
        _c("o_totalprice", MONEY),
        _c("o_orderdate", T.DateType()),
        _c("o_orderpriority", T.StringType()),
    ),
    keys=("o_orderkey",),
)
LINE_ITEMS = TableSpec(
    "line_items",
    (
        _c("l_orderkey", T.LongType(), required=True),
        _c("l_linenumber", T.IntegerType(), required=True),
        _c("l_quantity", MONEY),
        _c("l_extendedprice", MONEY),
        _c("l_discount", MONEY),
        _c("l_tax", MONEY),
        _c("l_returnflag", T.StringType()),
        _c("l_linestatus", T.StringType()),
        _c("l_shipdate", T.DateType()),
    ),
    keys=("l_orderkey", "l_linenumber"),
)

KB_ARTICLES = TableSpec(
    "kb_articles",
    (
        _c("doc_id", T.StringType(), required=True, max_length=100),
        _c("title", T.StringType(), required=True, max_length=500),
        _c("content", T.StringType(), required=True),
        _c("category", T.StringType(), required=True, max_length=100),
        _c("last_updated", T.TimestampNTZType(), default="localtimestamp()"),
    ),
    keys=("doc_id",),
)
KB_CHANGES = TableSpec(
    "kb_article_changes",
    (
        _c("change_id", T.LongType(), required=True),
        _c("batch_id", T.LongType(), required=True),
        _c("doc_id", T.StringType()),
        _c("title", T.StringType()),
        _c("content", T.StringType()),
        _c("category", T.StringType()),
        _c("last_updated", T.TimestampNTZType()),
        _c("arrived_at", T.TimestampNTZType(), required=True),
    ),
)
SEARCH_REQUESTS = TableSpec(
    "search_requests",
    (
        _c("request_id", T.LongType(), required=True),
        _c("asked_at", T.TimestampNTZType(), required=True),
        _c("query_text", T.StringType(), required=True),
        _c("category", T.StringType()),
    ),
    keys=("request_id",),
)
TIER_LOOKUPS = TableSpec(
    "tier_lookups",
    (
        _c("lookup_id", T.LongType(), required=True),
        _c("customer_id", T.StringType()),
        _c("requested_at", T.TimestampNTZType(), required=True),
    ),
    keys=("lookup_id",),
)

TABLES: dict[str, TableSpec] = {
    t.name: t
    for t in (
        REGIONS,
        NATIONS,
        CUSTOMERS,
        ORDERS,
        LINE_ITEMS,
        KB_ARTICLES,
        KB_CHANGES,
        SEARCH_REQUESTS,
        TIER_LOOKUPS,
    )
}

SALES_TABLES = ("geo_regions", "geo_nations", "customers", "order_headers", "line_items")


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``base_dir`` conformed to its declared schema.

    A stored table without one of its required columns is an error: filling
    it would hide a broken load.
    """
    df = spark.read.parquet(table_path(base_dir, name))
    spec = TABLES.get(name)
    if spec is None:
        return df
    missing = [c.name for c in spec.columns if c.required and c.name not in df.columns]
    if missing:
        raise ValueError(f"stored table {name} lacks the required columns {missing}")
    return spec.conform(df)
