"""Exact decimal arithmetic for money columns.

Amounts are summed as decimals, never doubles. Averages and ratios divide
decimals at high scale and then round half up, which equals exact half-up
rounding for all realistic magnitudes (Spark's own ``avg`` rounds to 6 places
first, which can round twice).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerspark.schemas import MONEY, TOTAL


def money_sum(col: Column) -> Column:
    """Decimal total as ``decimal(18,2)``."""
    return F.sum(col).cast(TOTAL)


def mean_half_up(total: Column, count: Column, scale: int = 2) -> Column:
    """``total / count`` rounded half up; null when count is 0 or null."""
    n = count.cast(T.DecimalType(20, 0))
    return F.round(F.try_divide(total.cast(TOTAL), n), scale).cast(T.DecimalType(18, scale))


def ratio_half_up(num: Column, den: Column, scale: int, times: int = 1,
                  precision: int = 18) -> Column:
    """``num * times / den`` rounded half up to ``scale`` places; null if den is 0."""
    n = num.cast(TOTAL)
    if times != 1:
        n = n * F.lit(times).cast(T.DecimalType(len(str(times)), 0))
    return F.round(F.try_divide(n, den.cast(TOTAL)), scale).cast(T.DecimalType(precision, scale))


def expense_abs(is_expense: str = "is_expense", amount: str = "amount") -> Column:
    """Absolute amount of an expense row, null for other rows."""
    return F.when(F.col(is_expense) == 1, F.abs(F.col(amount)))


def income_abs(is_expense: str = "is_expense", amount: str = "amount") -> Column:
    """Absolute amount of a non-expense row, null for expenses."""
    return F.when(F.col(is_expense) == 0, F.abs(F.col(amount)))


_AMOUNT_DIGITS = r"-?(?:0|[1-9][0-9]{0,2}(?: [0-9]{3})*),[0-9]{2}"


AMOUNT_PATTERN = _AMOUNT_DIGITS
