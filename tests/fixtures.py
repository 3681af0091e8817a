"""Small hand-built sales tables with the awkward cases in them.

All names and amounts are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from metricloom.plans.sales import sales_model
from metricloom.sources.catalog import TABLES

LOGICAL = {
    "regions": "geo_regions",
    "nations": "geo_nations",
    "customers": "customers",
    "orders": "order_headers",
    "line_items": "line_items",
}

ROWS = {
    "geo_regions": [(0, "AFRICA"), (1, "AMERICA")],
    "geo_nations": [(0, "KENYA", 0), (1, "PERU", 1), (2, "NOWHERE", 9)],
    "customers": [
        (1, "Acme", 0, D("5000.00"), "BUILDING"),
        (2, "Acme", 1, D("9000.01"), "MACHINERY"),  # namesake of customer 1
        (3, "Zed", None, None, "HOUSEHOLD"),  # no nation, no balance
        (4, "Lonely", 1, D("-1.00"), "BUILDING"),  # never orders
        (5, "Far", 2, D("9000.00"), None),  # nation whose region is missing
    ],
    "order_headers": [
        (10, 1, "F", D("100.00"), dt.date(1995, 3, 1), "1-URGENT"),
        (11, 1, "O", D("300.00"), dt.date(1995, 5, 1), "3-MEDIUM"),  # no lines
        (12, 2, "P", D("50.00"), dt.date(1997, 2, 3), "2-HIGH"),
        (13, 99, "O", D("10.00"), dt.date(1997, 2, 4), None),  # customer missing
        (14, 3, None, None, None, "5-LOW"),  # undated
        (15, 5, "o", D("20.00"), dt.date(1997, 6, 2), "2-HIGH"),
    ],
    "line_items": [
        (10, 1, D("1"), D("1234.13"), D("0.00"), D("0.10"), "R", "F", dt.date(1995, 3, 1)),
        (10, 2, D("1"), D("100.00"), D("0.05"), D("0.00"), "N", "F", dt.date(1995, 3, 6)),
        (10, 2, D("1"), D("100.00"), D("0.05"), D("0.00"), "N", "F", dt.date(1995, 3, 6)),  # re-delivery
        (10, 3, D("2"), D("50.00"), None, D("0.00"), "A", "F", dt.date(1995, 2, 27)),  # ships early
        (12, 1, D("1"), D("1000.00"), D("0.12"), D("0.02"), "R", "O", dt.date(1997, 2, 10)),
        (12, 1, D("1"), D("1000.00"), D("0.11"), D("0.02"), "R", "O", dt.date(1997, 2, 4)),  # correction
        (13, 1, D("1"), D("10.00"), D("0.20"), None, None, "O", None),
        (14, 1, D("1"), D("5.00"), D("0.00"), D("0.00"), "N", "O", dt.date(1997, 1, 1)),
        (15, 1, D("1"), D("7.00"), D("0.01"), D("0.00"), "N", "O", dt.date(1997, 6, 3)),
        (777, 1, D("1"), D("40.00"), D("0.00"), D("0.00"), "N", "O", dt.date(1997, 1, 1)),  # orphan
    ],
}


def tiny_frames(spark):
    out = {}
    for logical, stored in LOGICAL.items():
        spec = TABLES[stored]
        out[logical] = spark.createDataFrame(ROWS[stored], spec.schema)
    return out


def tiny_model(spark):
    return sales_model(spark, "", frames=tiny_frames(spark))


def write_tiny_tables(spark, folder: str) -> str:
    for logical, stored in LOGICAL.items():
        tiny_frames(spark)[logical].write.mode("overwrite").parquet(f"{folder}/{stored}.parquet")
    return folder
