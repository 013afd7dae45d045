"""Column expressions for monthly periods. A *period* is the first ``YYYY-MM`` match anywhere in a string."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    floor,
    format_string,
    lit,
    make_date,
    regexp_substr,
    when,
)

# Matches the YYYY-MM token in directory names.
PERIOD_PATTERN = "[0-9]{4}-[0-9]{2}"


def extract_period(text: Column) -> Column:
    """Return the first ``YYYY-MM`` token without validating it, or null if there is none."""
    return regexp_substr(text, lit(PERIOD_PATTERN))


def is_valid_period(period: Column) -> Column:
    return period.substr(6, 2).between("01", "12")


def extract_valid_period(text: Column) -> Column:
    """Return the period in a string, or null if it is missing or its month is outside 01 to 12."""
    period = extract_period(text)
    return when(is_valid_period(period), period)


def _split_period(period: Column) -> tuple[Column, Column]:
    return period.substr(1, 4).cast("int"), period.substr(6, 2).cast("int")


def period_start_date(period: Column) -> Column:
    """Return the first day of a period, or null if the period is invalid."""
    return when(is_valid_period(period), make_date(*_split_period(period), lit(1)))


def period_to_month_index(period: Column) -> Column:
    """Convert a period to a month index, so that consecutive periods differ by one."""
    year, month = _split_period(period)
    return year * 12 + month - 1


def month_index_to_period(month_index: Column) -> Column:
    """Convert a month index to a period. Inverse of :func:`period_to_month_index`."""
    return format_string("%04d-%02d", floor(month_index / 12), month_index % 12 + 1)
