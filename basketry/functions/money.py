"""Exact decimal arithmetic for revenue and rounded ratios.

All money stays decimal. Ratios and means are rounded half away from zero
from their exact value, never from an already truncated quotient.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def line_revenue(quantity: str | Column = "quantity",
                 unit_price: str | Column = "unit_price",
                 discount: str | Column = "discount_pct") -> Column:
    """quantity × unit_price × (1 − discount), exact as decimal(28,6)."""
    one = F.lit(1).cast(T.DecimalType(1, 0))
    return _col(quantity).cast(T.DecimalType(10, 0)) * _col(unit_price) * (one - _col(discount))


def round_money(col: Column, places: int = 2) -> Column:
    """Round half away from zero and type as decimal(38, places)."""
    return F.round(col, places).cast(T.DecimalType(38, places))


def round_ratio(numerator: Column, denominator: Column, places: int) -> Column:
    """numerator / denominator, rounded half away from zero to `places`.

    Computed in integer units of 10^-places as
    sign(n)·sign(d)·((2·10^k·|n| + |d|) div (2·|d|)), exact for decimal and
    integer inputs of scale up to 6, so 0.04999999 can never round twice up
    to 0.1. Null when the denominator is 0 or an input is null. The rounded
    result must fit in 18 digits of 10^-places units.
    """
    n = numerator.cast(T.DecimalType(38, 6))
    d = denominator.cast(T.DecimalType(38, 6))
    top = F.abs(n) * F.lit(2 * 10**places) + F.abs(d)
    bottom = F.abs(d) * F.lit(2)
    units = F.call_function("div", top, bottom)
    sign = (F.signum(n) * F.signum(d)).cast(T.LongType())
    value = (units * sign).cast(T.DecimalType(38, 0)) / F.lit(10**places)
    return F.when(d != 0, value.cast(T.DecimalType(38, places)))


def percent(numerator: Column, denominator: Column, places: int) -> Column:
    """100 × numerator / denominator, rounded half away from zero."""
    return round_ratio(numerator.cast(T.DecimalType(38, 6)) * F.lit(100), denominator, places)


def mean_rounded(total: Column, count: Column, places: int) -> Column:
    """A rounded mean from an exact sum and a count."""
    return round_ratio(total, count, places)
