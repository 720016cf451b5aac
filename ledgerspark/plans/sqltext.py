"""Fragments for the reference SQL (DuckDB dialect) kept beside the queries.

DuckDB divides decimals as doubles, so reference ratios and means are written
in integer cents with explicit half-up rounding, which states the intended
result exactly.
"""

from __future__ import annotations


def cents(expr: str) -> str:
    return f"CAST(ROUND(({expr}) * 100) AS HUGEINT)"


def _unit(scale: int) -> str:
    return "1" if scale == 0 else "0." + "0" * (scale - 1) + "1"


def div_half_up(num_int: str, den_int: str, mult: int, scale: int, prec: int = 18) -> str:
    """round_half_up(num_int * mult / den_int) * 10^-scale as DECIMAL(prec, scale); null if den is 0."""
    q = (f"sign({num_int}) * sign({den_int}) * ((2 * abs({num_int}) * {mult} + abs({den_int}))"
         f" // (2 * abs({den_int})))")
    return (f"(CASE WHEN ({den_int}) = 0 THEN NULL ELSE "
            f"CAST(CAST({q} AS DECIMAL(38,0)) * {_unit(scale)} AS DECIMAL({prec},{scale})) END)")


def mean2(sum_expr: str, count_expr: str) -> str:
    """Half-up mean to 2 places of a money sum over a count."""
    return div_half_up(cents(sum_expr), f"CAST({count_expr} AS HUGEINT)", 1, 2)


def ratio(num: str, den: str, scale: int, times: int = 1, prec: int = 18) -> str:
    """Half-up ``num * times / den`` of two money expressions."""
    return div_half_up(cents(num), cents(den), times * 10 ** scale, scale, prec)


def money(expr: str, prec: int = 18) -> str:
    return f"CAST({expr} AS DECIMAL({prec},2))"


EXP = "CASE WHEN is_expense = 1 THEN abs(amount) END"
INC = "CASE WHEN is_expense = 0 THEN abs(amount) END"
DOW = "(isodow(transaction_date) - 1)"
