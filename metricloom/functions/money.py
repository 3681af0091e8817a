"""Money arithmetic on exact decimals.

Amounts are ``decimal(12,2)``; products and sums stay exact decimals, and
rounding happens once, on output, half away from zero ("half up").
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def discount_amount(price="l_extendedprice", discount="l_discount") -> Column:
    """Discount in money: price * discount."""
    return _col(price) * _col(discount)


def net_price(price="l_extendedprice", discount="l_discount") -> Column:
    """Price after discount: price * (1 - discount)."""
    return _col(price) * (F.lit(1) - _col(discount))


def taxed_price(price="l_extendedprice", discount="l_discount", tax="l_tax") -> Column:
    """Price after discount, plus tax."""
    return net_price(price, discount) * (F.lit(1) + _col(tax))


def round_money(c, places: int = 2) -> Column:
    """Round half up to ``places`` and type the result ``decimal(38, places)``."""
    return F.round(_col(c), places).cast(T.DecimalType(38, places))


def exact_mean(total, count, places: int = 2) -> Column:
    """``total / count`` rounded half up to ``places``, without double rounding.

    ``total`` must have at most ``places`` decimals (sums of ``decimal(12,2)``
    have 2).  The quotient is formed by integral division of scaled integers,
    so it equals rounding the exact rational mean.  NULL when ``count`` is 0
    or ``total`` is NULL.
    """
    total, count = _col(total), _col(count)
    scale = 10 ** places
    units = F.abs(total * F.lit(scale)).cast(T.DecimalType(38, 0))
    n = count.cast(T.DecimalType(38, 0))
    x = (units * 2 + n).cast(T.DecimalType(38, 0))
    y = (n * 2).cast(T.DecimalType(38, 0))
    # x - pmod(x, y) is a multiple of y, so the division below is exact.
    q = ((x - F.pmod(x, y)) / y).cast(T.DecimalType(38, 0))
    signed = F.when(total < 0, -q).otherwise(q)
    value = (signed / F.lit(scale)).cast(T.DecimalType(38, places))
    return F.when((count > 0) & total.isNotNull(), value)


def pct_change(current, prior) -> Column:
    """(current - prior) / prior * 100 as a double; NULL when prior is NULL or 0."""
    current, prior = _col(current), _col(prior)
    diff = (current - prior).cast("double")
    return F.when(prior.isNotNull() & (prior != 0), diff / prior.cast("double") * 100.0)


def format_currency(c) -> Column:
    """Dollar text with thousands separators and two decimals, e.g. ``-$1,234.13``.

    The value is rounded half up first; ``format_number`` alone would round
    half to even.
    """
    c = _col(c)
    rounded = F.round(c, 2)
    body = F.format_number(F.abs(rounded), 2)
    return F.when(
        c.isNotNull(),
        F.concat(F.when(rounded < 0, F.lit("-$")).otherwise(F.lit("$")), body),
    )


def exact_ratio(num, den, places: int = 6, scale: int = 4) -> Column:
    """``num / den`` rounded half up to ``places``, without double rounding.

    ``num`` and ``den`` are decimals with at most ``scale`` decimals.  Both are
    turned into integers at that scale and divided by integral arithmetic.
    NULL when either is NULL or ``den`` is 0.
    """
    num, den = _col(num), _col(den)
    k = F.lit(10 ** scale)
    a = F.abs(num * k).cast(T.DecimalType(38, 0))
    b = F.abs(den * k).cast(T.DecimalType(38, 0))
    x = (a * F.lit(2 * 10 ** places) + b).cast(T.DecimalType(38, 0))
    y = (b * 2).cast(T.DecimalType(38, 0))
    q = ((x - F.pmod(x, y)) / y).cast(T.DecimalType(38, 0))
    negative = (num < 0) != (den < 0)
    signed = F.when(negative & (a != 0), -q).otherwise(q)
    value = (signed / F.lit(10 ** places)).cast(T.DecimalType(38, places))
    return F.when(den != 0, value)
