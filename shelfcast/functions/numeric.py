"""Numeric column helpers that implement the library's null-handling conventions."""

from __future__ import annotations

import math
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, greatest, least, lit, when


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column, or return a Column unchanged."""
    return col(value) if isinstance(value, str) else value


def finite(value: Column | str) -> Column:
    """Replace NaN and infinite values with null. Relies on Spark ordering NaN above infinity."""
    return when(F.abs(value) < math.inf, as_column(value))


def to_finite_double(name: str) -> Column:
    """Cast a column of any type to double, returning null for invalid or non-finite values."""
    cast_sql = _try_cast_double_sql(name)
    return expr(f"CASE WHEN abs({cast_sql}) < double('Infinity') THEN {cast_sql} END")


def to_double_array(column_names: Iterable[str]) -> Column:
    """Combine columns of any type into an array of doubles, with null where the cast fails."""
    return expr(f"array({', '.join(map(_try_cast_double_sql, column_names))})")


def floor_at_zero(value: Column | str) -> Column:
    """Replace negative values with 0. Unlike ``greatest``, this preserves nulls."""
    value = as_column(value)
    return when(value < 0, 0).otherwise(value)


def positive_part(value: Column | str) -> Column:
    """Replace both negative values and nulls with 0."""
    return greatest(value, lit(0))


def zero_if_null(value: Column | str) -> Column:
    """Replace nulls with 0, leaving negative values unchanged."""
    return coalesce(value, lit(0))


def clamp(value: Column, lower: float, upper: float) -> Column:
    """Clamp a value to ``[lower, upper]``; null becomes ``lower``."""
    return least(greatest(value, lit(lower)), lit(upper))


def total(value: Column | str) -> Column:
    """Sum the non-null values in a group, returning 0 if there are none."""
    return zero_if_null(F.sum(value))


def _try_cast_double_sql(name: str) -> str:
    return f"try_cast(`{name.replace('`', '``')}` AS double)"
