"""Expressions for ``YYYY-MM-DD`` date strings. All are independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from landfall.functions.columns import ColumnOrName, as_column

UNKNOWN_PERIOD = "unknown"

# Spark's cast accepts whitespace, time suffixes and unpadded numbers. Year 0 is not a valid calendar year.
_ISO_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def parse_iso_date(date_str: ColumnOrName) -> Column:
    """Parse a date in strict ``YYYY-MM-DD`` format, returning null for invalid input."""
    date_str = as_column(date_str)
    return F.when(date_str.rlike(_ISO_DATE_PATTERN), date_str.try_cast("date"))


def parse_iso_date_sql(expr: str) -> str:
    """Return the SQL equivalent of :func:`parse_iso_date` for the SQL expression ``expr``."""
    return f"IF({expr} RLIKE r'{_ISO_DATE_PATTERN}', try_cast({expr} AS DATE), NULL)"


def date_offset(start: ColumnOrName, days: ColumnOrName) -> Column:
    """Add ``days``, which can be of any integer type, to a date."""
    return F.date_add(start, as_column(days).cast("int"))


def format_iso_date(date: ColumnOrName) -> Column:
    """Format a date as ``YYYY-MM-DD``, returning null for years outside 1-9999."""
    date = as_column(date)
    return F.when(F.year(date).between(1, 9999), date.cast("string"))


def day_key(date_str: ColumnOrName) -> Column:
    """Return the ``YYYY-MM-DD`` day key for a date string, or ``unknown`` if the date is invalid."""
    return F.when(F.isnull(parse_iso_date(date_str)), UNKNOWN_PERIOD).otherwise(
        as_column(date_str)
    )


def month_key(date_str: ColumnOrName) -> Column:
    """Return the ``YYYY-MM`` month key for a date string, or ``unknown`` if the date is invalid."""
    return F.when(F.isnull(parse_iso_date(date_str)), UNKNOWN_PERIOD).otherwise(
        F.substring(date_str, 1, 7)
    )
