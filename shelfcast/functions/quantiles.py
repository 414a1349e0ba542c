"""Helpers for quantile labels, interpolation and interquartile range (IQR) outlier fences."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from itertools import pairwise
from operator import and_, or_

from pyspark.sql import Column
from pyspark.sql.functions import ceil, col, floor, get, lit, size, when

from shelfcast.functions.numeric import as_column, floor_at_zero

IQR_MULTIPLIER = 1.5


def quantile_labels(quantiles: Sequence[float]) -> list[str]:
    """Return a label such as ``p10`` for each quantile.

    Quantiles must be strictly increasing, lie in (0, 1) and round to distinct percentiles.
    """
    labels = [f"p{round(quantile * 100):02d}" for quantile in quantiles]
    if not quantiles or any(
        lower >= upper for lower, upper in pairwise([0, *quantiles, 1])
    ):
        raise ValueError(
            f"quantiles must rise from above 0 to below 1, not {list(quantiles)}"
        )
    if len(set(labels)) < len(labels):
        raise ValueError(f"quantiles {list(quantiles)} share a label: {labels}")
    return labels


def quantile_columns(quantiles: Sequence[float]) -> list[str]:
    """Return the forecast column name for each quantile, such as ``demand_p10``."""
    return [f"demand_{label}" for label in quantile_labels(quantiles)]


def all_not_null(columns: Sequence[Column | str]) -> Column:
    """Check whether all columns are non-null."""
    return reduce(and_, (as_column(column).isNotNull() for column in columns))


def has_quantile_crossing(columns: Sequence[Column | str]) -> Column:
    """Check whether all quantile columns are non-null and at least one exceeds the next."""
    crossings = (
        as_column(lower) > as_column(upper) for lower, upper in pairwise(columns)
    )
    return all_not_null(columns) & reduce(or_, crossings, lit(False))


def array_quantile(sorted_values: Column, quantile: float) -> Column:
    """Return the linearly interpolated quantile of a sorted array, or null if it is empty."""
    position = (size(sorted_values) - 1) * quantile
    lower = get(sorted_values, floor(position).cast("int"))
    upper = get(sorted_values, ceil(position).cast("int"))
    return lower + (position - floor(position)) * (upper - lower)


def interpolate(level: Column, knots: Mapping[float, Column]) -> Column:
    """Linearly interpolate between knots at ``level``, extrapolating outside their range."""
    segments = [
        (x1, knots[x0] + (level - x0) * (knots[x1] - knots[x0]) / (x1 - x0))
        for x0, x1 in pairwise(sorted(knots))
    ]
    value = segments[-1][1]
    for segment_end, segment_value in reversed(segments[:-1]):
        value = when(level <= segment_end, segment_value).otherwise(value)
    return value


def iqr_fences(q1: Column, q3: Column) -> dict[str, Column]:
    """Return the quartiles and their IQR outlier fences, with the lower fence floored at 0."""
    fence_offset = IQR_MULTIPLIER * (q3 - q1)
    return {
        "q1": q1,
        "q3": q3,
        "lower_fence": floor_at_zero(q1 - fence_offset),
        "upper_fence": q3 + fence_offset,
    }


def outlier_direction(value: Column | str) -> Column:
    """Return ``low`` or ``high`` for a value strictly outside its row's fences, otherwise null."""
    value = as_column(value)
    return when(value < col("lower_fence"), "low").when(
        value > col("upper_fence"), "high"
    )
