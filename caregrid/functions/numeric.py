"""Rates, rounding and money types.

Rounding follows the warehouse convention: scale by 10^n, round half away from
zero on the double, scale back.  On the binary value this gives 57/800 ->
0.0712, the result dashboards already publish.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)
TOTAL_MONEY = T.DecimalType(38, 2)


def rounded(x: Column, digits: int) -> Column:
    scale = float(10 ** digits)
    return F.round(x.cast("double") * F.lit(scale)) / F.lit(scale)


def ratio(numerator: Column, denominator: Column) -> Column:
    """Double ratio, null when the denominator is zero or null."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def rounded_ratio(numerator: Column, denominator: Column, digits: int = 4) -> Column:
    return rounded(ratio(numerator, denominator), digits)


def to_money(x: Column) -> Column:
    return x.cast(MONEY)


def to_total_money(x: Column) -> Column:
    return x.cast(TOTAL_MONEY)
