"""Calendar columns derived from a date, Monday = 0 throughout."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def day_of_week(d: Column) -> Column:
    """Monday 0 .. Sunday 6."""
    return F.weekday(d)


def day_name(d: Column) -> Column:
    """English weekday name, e.g. ``Monday``."""
    return F.date_format(d, "EEEE")


def period(d: Column) -> Column:
    """Month number ``year * 12 + month`` used to order months across years."""
    return F.year(d) * 12 + F.month(d)


def period_year(p: Column) -> Column:
    return F.floor((p - 1) / 12).cast("int")


def period_month(p: Column) -> Column:
    return ((p - 1) % 12 + 1).cast("int")


def period_start(p: Column) -> Column:
    """First day of the month of a period number."""
    return F.make_date(period_year(p), period_month(p), F.lit(1))


def days_since_payday(d: Column, payday: int = 3) -> Column:
    """Days since the most recent ``payday``-th of a month on or before ``d``."""
    return (F.dayofmonth(F.date_sub(d, payday - 1)) - 1).cast("int")


def calendar_columns(d: Column) -> dict[str, Column]:
    """The calendar feature set of a transaction date."""
    dom = F.dayofmonth(d)
    dow = day_of_week(d)
    return {
        "year": F.year(d).cast("int"),
        "month": F.month(d).cast("int"),
        "day": dom.cast("int"),
        "day_of_week": dow.cast("int"),
        "week_of_year": F.weekofyear(d).cast("int"),
        "quarter": F.quarter(d).cast("int"),
        "day_name": day_name(d),
        "is_weekend": F.when(dow >= 5, 1).otherwise(0),
        "is_month_start": F.when(dom <= 3, 1).otherwise(0),
        "is_month_end": F.when(dom >= 28, 1).otherwise(0),
        "days_since_payday": days_since_payday(d),
    }
