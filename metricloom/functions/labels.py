"""Code-to-label mappings documented by the sales model."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Order status codes and their names.
ORDER_STATUS_LABELS = {"F": "Fulfilled", "O": "Open", "P": "Partial"}

# Documented value lists of the model's dimensions.
MARKET_SEGMENTS = ("AUTOMOBILE", "BUILDING", "FURNITURE", "HOUSEHOLD", "MACHINERY")
ORDER_STATUSES = ("F", "O", "P")
REGION_NAMES = ("AFRICA", "AMERICA", "ASIA", "EUROPE", "MIDDLE EAST")


def order_status_label(code="o_orderstatus") -> Column:
    """Name of a status code, compared exactly; other codes and NULL give NULL."""
    c = F.col(code) if isinstance(code, str) else code
    out = None
    for k, v in ORDER_STATUS_LABELS.items():
        out = (F.when(c == k, v) if out is None else out.when(c == k, v))
    return out
