"""Feature engineering for stored or externally supplied panels.

These panels may have gaps, null demand and extra columns, so features use window functions over
the existing rows. Each series has at most one row per week, which keeps window partitions small.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    avg,
    col,
    count_if,
    least,
    lit,
    row_number,
    stddev_samp,
    weekofyear,
)

from shelfcast.functions.numeric import to_finite_double, zero_if_null
from shelfcast.functions.weeks import parse_week_number
from shelfcast.operators.features import (
    PEER_FEATURES,
    feature_columns,
    history_columns,
    require_no_leakage,
    series_window,
    trend,
)
from shelfcast.operators.joins import look_up, hint_shuffle_join
from shelfcast.session import get_shuffle_partitions
from shelfcast.settings import FOUR_LAGS, SERIES_KEY, FeatureSet
from shelfcast.sources.schema import require_columns
from shelfcast.sources.sinks import write_scratch

# Spark sizes tasks and broadcasts by compressed bytes, which underestimates the size of a panel.
# Use row counts instead, limiting each task's sort or lookup to roughly this many rows.
MAX_ROWS_PER_TASK = 250_000


def with_panel_features(
    panel: DataFrame, feature_set: FeatureSet = FOUR_LAGS
) -> DataFrame:
    """Add features to a panel with series keys, ``demand`` and a period, preserving other columns.

    The period is ``week`` for the full style and ``week_label`` for the compact one. Lags and
    windows are row-based within each series, and ``week_index`` numbers the panel's distinct weeks.
    Raises if a column is missing, a series has duplicate periods or the leakage audit fails.
    """
    period_col = "week_label" if feature_set.style == "compact" else "week"
    require_columns(panel, [*SERIES_KEY, period_col, "demand"], "the panel")
    feature_cols = feature_columns(feature_set)
    df = panel.drop(*feature_cols).withColumn("demand", to_finite_double("demand"))
    history_exprs = _history_feature_exprs(feature_set, period_col)
    num_partitions = max(
        get_shuffle_partitions(df.sparkSession),
        math.ceil(df.count() / MAX_ROWS_PER_TASK),
    )
    audit_df = df.repartition(num_partitions, *SERIES_KEY).withColumns(history_exprs)
    require_no_leakage(audit_df, feature_set.lags, period_col)
    selected_exprs = {
        name: history_exprs[name] for name in history_columns(feature_set)
    }
    if feature_set.style == "compact":
        features_df = df.repartition(num_partitions, *SERIES_KEY).withColumns(
            selected_exprs
        )
        return features_df.withColumn("week_number", parse_week_number(period_col))

    features_df = (
        _with_calendar_and_peer_features(df, num_partitions)
        .repartition(num_partitions, *SERIES_KEY)
        .withColumns(selected_exprs)
    )
    return features_df.withColumn("trend", trend(feature_set)).select(
        *df.columns, *feature_cols
    )


def _with_calendar_and_peer_features(df: DataFrame, num_partitions: int) -> DataFrame:
    """Add calendar features and peer means while the rows are still narrow."""
    # Safe to collect: the calendar bounds the number of distinct weeks.
    weeks = sorted(week for (week,) in df.select("week").dropna().distinct().collect())
    week_index = array_position(
        lit(weeks).cast("array<date>"), col("week").cast("date")
    )
    calendar_exprs = {
        "iso_week": weekofyear("week"),
        "week_index": week_index.cast("int"),
    }
    features_df = df.withColumns(calendar_exprs)
    for name, key_col in PEER_FEATURES.items():
        peer_means = df.groupBy(key_col, "week").agg(avg("demand").alias(name))
        lagged_means = write_scratch(
            peer_means.withColumn("week_index", calendar_exprs["week_index"] + 1)
        )
        join_keys = [key_col, "week_index"]
        if lagged_means.count() > MAX_ROWS_PER_TASK:
            features_df = features_df.repartition(num_partitions, *join_keys)
            lagged_means = hint_shuffle_join(lagged_means)
        features_df = look_up(features_df, lagged_means, join_keys, name)
    return features_df


def _history_feature_exprs(
    feature_set: FeatureSet, period_col: str
) -> dict[str, Column]:
    """Build expressions for the lags, always including ``lag_1``, and all rolling statistics."""
    window_spec = series_window(period_col)
    exprs = {
        f"lag_{lag}": F.lag("demand", lag).over(window_spec)
        for lag in (1, *feature_set.lags)
    }
    for window_size in feature_set.windows:
        trailing_window = window_spec.rowsBetween(-window_size, -1)
        stddev = stddev_samp("demand").over(trailing_window)
        zero_count = count_if(col("demand") == 0).over(trailing_window)
        statistics = {
            "mean": avg("demand").over(trailing_window),
            "std": zero_if_null(stddev) if feature_set.style == "compact" else stddev,
            "min": F.min("demand").over(trailing_window),
            "max": F.max("demand").over(trailing_window),
            "zero_share": zero_count
            / least(lit(window_size), row_number().over(window_spec)),
        }
        exprs.update(
            {f"{name}_{window_size}": expr for name, expr in statistics.items()}
        )
    return exprs
