"""Calendar helpers: strict day parsing and calendar attributes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sale days are written day first, as dd.MM.yyyy (for example 02.01.2013).
DAY_FORMAT = "dd.MM.yyyy"
_DAY_PATTERN = r"^[0-9]{2}\.[0-9]{2}\.[0-9]{4}$"

# Period 0 is January of this year; periods count calendar months from it.
FIRST_PERIOD_YEAR = 2013


def parse_sale_day(text: Column) -> Column:
    """The day written as ``dd.MM.yyyy``, or NULL for any other text.

    Padding, other separators, ISO dates and impossible days (31.02) give NULL
    instead of an error.
    """
    return F.when(text.rlike(_DAY_PATTERN), F.try_to_date(text, DAY_FORMAT))


def period_of_day(day: Column) -> Column:
    """Period number (months since January of the first year) of a date."""
    return ((F.year(day) - F.lit(FIRST_PERIOD_YEAR)) * 12 + F.month(day) - 1).cast("int")


def month_of_period(period: Column) -> Column:
    """Calendar month 1..12 of a period number."""
    return (F.pmod(period, F.lit(12)) + 1).cast("int")


def weekday_order(day: Column) -> Column:
    """1 for Monday .. 7 for Sunday."""
    return (F.weekday(day) + 1).cast("int")


def weekday_name(day: Column) -> Column:
    """English full weekday name (Monday)."""
    return F.date_format(day, "EEEE")


def month_name(day: Column) -> Column:
    """English full month name (January)."""
    return F.date_format(day, "MMMM")
