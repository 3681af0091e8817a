"""Declared tables: schemas, keys, constraints, loading and snapshots."""

from metricloom.sources.catalog import (
    ColumnSpec,
    TableSpec,
    TABLES,
    SALES_TABLES,
    read_table,
)

__all__ = ["ColumnSpec", "TableSpec", "TABLES", "SALES_TABLES", "read_table"]
