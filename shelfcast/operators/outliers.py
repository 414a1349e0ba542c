"""Interquartile range (IQR) outlier detection for possible stock-outs, promotions or entry errors.

The exact operators take weekly rows, so group size is bounded by the number of weeks. For groups
that span stores, use :func:`approx_fence_report`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    inline,
    isnotnull,
    percentile_approx,
    size,
    sort_array,
    struct,
    when,
)

from shelfcast.functions.numeric import total
from shelfcast.functions.quantiles import array_quantile, outlier_direction, iqr_fences
from shelfcast.operators.histories import Histories
from shelfcast.operators.joins import with_group_aggregates
from shelfcast.operators.sales import QUANTILE_ACCURACY
from shelfcast.settings import SERIES_KEY

_QUARTILE_LEVELS = (0.25, 0.75)
_FENCE_COLUMNS = ("q1", "q3", "lower_fence", "upper_fence")


def with_fences(rows: DataFrame, array: str) -> DataFrame:
    """Add the exact quartiles and IQR fences of each row's array of weekly values."""
    q1, q3 = (array_quantile(col("_ordered"), level) for level in _QUARTILE_LEVELS)
    return (
        rows.withColumn("_ordered", sort_array(array))
        .withColumns({"q1": q1, "q3": q3})
        .withColumns(iqr_fences(col("q1"), col("q3")))
        .drop("_ordered")
    )


def fence_report(
    weekly_df: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Compute the week count, exact quartiles, IQR fences and outlier counts per group."""

    def count_outliers(direction: str) -> Column:
        outliers = F.filter(
            "values", lambda value: outlier_direction(value) == direction
        )
        return size(outliers).cast("bigint").alias(f"{direction}_weeks")

    fences_df = with_fences(
        weekly_df.groupBy(*group_cols).agg(collect_list(value_col).alias("values")),
        "values",
    )
    week_count = size("values").cast("bigint").alias("week_count")
    return fences_df.select(
        *group_cols,
        week_count,
        *_FENCE_COLUMNS,
        count_outliers("low"),
        count_outliers("high"),
    )


def flag_outlier_weeks(
    weekly_df: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Add each group's IQR fences to its rows, and a ``direction`` for those strictly outside."""
    non_key_cols = [column for column in weekly_df.columns if column not in group_cols]
    grouped_df = weekly_df.groupBy(*group_cols).agg(
        collect_list(struct(*non_key_cols)).alias("weeks")
    )
    fences_df = with_fences(grouped_df, f"weeks.{value_col}")
    return _with_outlier_direction(
        fences_df.select("*", inline("weeks")), weekly_df.columns, value_col
    )


def filter_outlier_weeks(
    weekly_df: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Return only the rows that :func:`flag_outlier_weeks` flags as outliers."""
    return flag_outlier_weeks(weekly_df, group_cols, value_col).filter(
        isnotnull("direction")
    )


def find_series_outliers(histories: Histories) -> DataFrame:
    """Return the panel rows strictly outside their series' IQR fences, including imputed zeros."""
    panel = histories.transform(with_fences, "demands").unfold()
    flagged_df = _with_outlier_direction(
        panel, [*SERIES_KEY, "week", "demand", "is_imputed"], "demand"
    )
    return flagged_df.filter(isnotnull("direction"))


def approx_fence_report(
    rows: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Compute approximate quartiles and fences, with exact outlier counts, for any group size."""
    quartiles = percentile_approx(
        value_col, list(_QUARTILE_LEVELS), QUANTILE_ACCURACY
    ).alias("quartiles")
    direction = outlier_direction(value_col)
    count = col("count")
    report = (
        with_group_aggregates(
            rows.groupBy(*group_cols, value_col).count(),
            group_cols,
            quartiles,
            over=rows,
        )
        .withColumns(iqr_fences(col("quartiles")[0], col("quartiles")[1]))
        .groupBy(*group_cols, *_FENCE_COLUMNS)
        .agg(
            F.sum(count).alias("n"),
            total(when(direction == "low", count)).alias("low_rows"),
            total(when(direction == "high", count)).alias("high_rows"),
        )
    )
    return report.select(*group_cols, "n", *_FENCE_COLUMNS, "low_rows", "high_rows")


def _with_outlier_direction(
    rows: DataFrame, columns: Sequence[str], value_col: str
) -> DataFrame:
    direction = outlier_direction(value_col).alias("direction")
    return rows.select(*columns, "lower_fence", "upper_fence", direction)
