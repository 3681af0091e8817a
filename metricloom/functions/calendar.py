"""Business-day arithmetic with built-in date functions (Monday to Friday)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _weekday0(d: Column) -> Column:
    """Monday = 0 ... Sunday = 6."""
    return F.weekday(d)


def business_days_between(start, end) -> Column:
    """Count of dates d with start < d <= end that fall Monday to Friday.

    NULL when either date is NULL or ``end`` is before ``start``.  Computed in
    closed form (whole weeks plus a remainder), so it costs O(1) per row.
    """
    s = F.col(start) if isinstance(start, str) else start
    e = F.col(end) if isinstance(end, str) else end
    n = F.datediff(e, s)
    weeks = F.floor(n / 7)
    rem = n - weeks * 7
    ws = _weekday0(s)
    # Remaining days are s+1 .. s+rem (rem in 0..6); day s+k has weekday (ws+k) % 7.
    extra = F.lit(0)
    for k in range(1, 7):
        extra = extra + F.when((F.lit(k) <= rem) & (F.pmod(ws + k, F.lit(7)) < 5), 1).otherwise(0)
    return F.when(n >= 0, (weeks * 5 + extra).cast("int"))
