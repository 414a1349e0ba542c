"""Helpers for Monday-to-Sunday weeks, represented as dates or ISO labels such as ``2024-W05``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_add,
    extract,
    format_string,
    lit,
    make_date,
    substring_index,
    timestamp_add,
    trunc,
    weekofyear,
    when,
)
from pyspark.sql.types import (
    DataType,
    DateType,
    NumericType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from shelfcast.functions.numeric import as_column


def week_start(day: Column | str) -> Column:
    """Truncate a date to the Monday of its week."""
    return trunc(day, "week")


def week_label(day: Column | str) -> Column:
    """Format a date as an ISO week label that sorts chronologically; 2021-01-01 is ``2020-W53``."""
    year = extract(lit("YEAROFWEEK"), as_column(day))
    return when(year.isNotNull(), format_string("%04d-W%02d", year, weekofyear(day)))


def parse_week_number(label: Column | str) -> Column:
    """Extract the week number from an ISO week label."""
    return substring_index(label, "-W", -1).cast("int")


def label_start(label: Column | str) -> Column:
    """Convert an ISO week label to the date of its Monday. January 4 always falls in week 1."""
    year = substring_index(label, "-W", 1).cast("int")
    first_monday = week_start(make_date(year, lit(1), lit(4)))
    return date_add(first_monday, (parse_week_number(label) - 1) * 7)


def next_period(period: Column, data_type: DataType) -> Column:
    """Advance a period by one week for dates, timestamps and week labels, or by 1 for numbers."""
    if isinstance(data_type, DateType):
        return date_add(period, 7)
    if isinstance(data_type, (TimestampType, TimestampNTZType)):
        return timestamp_add("WEEK", lit(1), period)
    if isinstance(data_type, StringType):
        return week_label(date_add(label_start(period), 7))
    if isinstance(data_type, NumericType):
        return (period + 1).cast(data_type)
    raise TypeError(f"cannot step a period of type {data_type.simpleString()}")
