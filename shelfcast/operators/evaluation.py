"""Forecast evaluation and model comparison.

Predictions use long format, with one row per series, week and model, so a single aggregation can
score any number of models.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    avg,
    col,
    collect_set,
    concat,
    count,
    count_if,
    explode,
    get,
    inline,
    isnotnull,
    lit,
    size,
    stddev_samp,
    struct,
    try_divide,
    when,
)

from shelfcast.functions import metrics
from shelfcast.functions.numeric import floor_at_zero, total, zero_if_null
from shelfcast.functions.quantiles import (
    all_not_null,
    has_quantile_crossing,
    quantile_columns,
    quantile_labels,
)
from shelfcast.operators.histories import Histories
from shelfcast.operators.joins import hint_shuffle_join
from shelfcast.operators.ranking import place
from shelfcast.settings import QUANTILES, SERIES_KEY

# Penalty weights for bias and week-to-week WAPE variability in the selection score.
BIAS_PENALTY = 0.25
INSTABILITY_PENALTY = 0.10


def unpivot_predictions(
    df: DataFrame, models: Sequence[tuple[Column, float, Column | str]]
) -> DataFrame:
    """Unpivot prediction columns to long format, clipping negatives to 0 and dropping nulls.

    Each entry of ``models`` is a ``(name, quantile, prediction)`` tuple.
    """
    prediction_structs = (
        struct(
            name.alias("model"),
            lit(quantile).alias("quantile"),
            floor_at_zero(prediction).alias("prediction"),
        )
        for name, quantile, prediction in models
    )
    unpivoted_df = df.select(
        "week", *SERIES_KEY, "demand", inline(array(*prediction_structs))
    )
    return unpivoted_df.filter(isnotnull("prediction"))


def unpivot_quantile_forecasts(
    forecasts: DataFrame, family: Column, quantiles: Sequence[float] = QUANTILES
) -> DataFrame:
    """Unpivot quantile forecasts that include actual demand, naming models like ``<family>_p10``."""
    model_names = (
        concat(family, lit(f"_{label}")) for label in quantile_labels(quantiles)
    )
    return unpivot_predictions(
        forecasts, list(zip(model_names, quantiles, quantile_columns(quantiles)))
    )


def with_actual_demand(forecasts: DataFrame, histories: Histories) -> DataFrame:
    """Join actual ``demand`` to forecasts, dropping series and weeks outside the panel."""
    in_range_df = forecasts.filter(col("week").isin(list(histories.periods)))
    demand = get("demands", histories.slot_of(col("week"))).alias("demand")
    series_df = hint_shuffle_join(histories.rows.select(*SERIES_KEY, "demands"))
    return in_range_df.join(series_df, list(SERIES_KEY)).select(
        *forecasts.columns, demand
    )


def score(
    predictions: DataFrame,
    group_cols: Sequence[str] = ("model", "week", "quantile"),
    coverage_slack: float = 0.0,
) -> DataFrame:
    """Compute metrics per group. Demand up to ``prediction + coverage_slack`` counts as covered."""
    actual = col("demand")
    predicted = col("prediction")
    return predictions.groupBy(*group_cols).agg(
        metrics.mae(actual, predicted).alias("mae"),
        metrics.wape(actual, predicted).alias("wape"),
        metrics.bias(actual, predicted).alias("bias"),
        metrics.pinball_loss(actual, predicted, col("quantile")).alias("pinball_loss"),
        metrics.coverage(actual, predicted + coverage_slack).alias("coverage"),
        F.sum(actual).alias("actual_total"),
        F.sum(predicted).alias("predicted_total"),
        count("*").alias("n"),
    )


def median_leaderboard(weekly_metrics: DataFrame) -> DataFrame:
    """Rank the median models by mean weekly WAPE, weighting all weeks equally."""
    model_metrics = (
        weekly_metrics.filter(col("quantile") == 0.5)
        .groupBy("model")
        .agg(
            avg("mae").alias("mae_mean"),
            avg("wape").alias("wape_mean"),
            avg("bias").alias("bias_mean"),
            avg("pinball_loss").alias("pinball_mean"),
            stddev_samp("wape").alias("wape_std"),
            size(collect_set("week")).cast("bigint").alias("week_count"),
        )
    )
    return model_metrics.select(
        "*", place(asc_nulls_last("wape_mean"), "pinball_mean", "model")
    )


def quantile_comparison(weekly_metrics: DataFrame, family: str) -> DataFrame:
    """Rank the models whose name contains ``family`` by mean pinball loss, at each quantile."""
    model_metrics = (
        weekly_metrics.filter(col("model").contains(family))
        .groupBy("model", "quantile")
        .agg(
            avg("pinball_loss").alias("pinball_mean"),
            avg("coverage").alias("coverage_mean"),
            avg("wape").alias("wape_mean"),
            avg("bias").alias("bias_mean"),
        )
    )
    return model_metrics.select("*", place("pinball_mean", "model", by=["quantile"]))


def selection_ranking(leaderboard: DataFrame) -> DataFrame:
    """Rank a leaderboard's models by mean WAPE plus penalties for bias and instability."""
    selection_score = (
        col("wape_mean")
        + BIAS_PENALTY * F.abs("bias_mean")
        + INSTABILITY_PENALTY * zero_if_null("wape_std")
    )
    output_cols = ("model", "wape_mean", "bias_mean", "wape_std")
    scored_df = leaderboard.select(*output_cols, selection_score.alias("score"))
    return scored_df.select("*", place(asc_nulls_last("score"), "model"))


def crossing_rate(forecasts: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute the quantile crossing rate per group among forecasts with no null quantiles."""
    quantile_cols = quantile_columns(QUANTILES)
    counts_df = forecasts.groupBy(*group_cols).agg(
        count("*").alias("row_count"),
        count_if(all_not_null(quantile_cols)).alias("complete_rows"),
        count_if(has_quantile_crossing(quantile_cols)).alias("crossed_rows"),
    )
    return counts_df.withColumn(
        "crossing_rate", try_divide("crossed_rows", "complete_rows")
    )


def fold_summary(df: DataFrame, validation_weeks: Sequence[date]) -> DataFrame:
    """Summarise each expanding-window fold: one validation week and all earlier training weeks.

    Folds with no training or no validation rows are skipped, as they are in the backtest.
    """
    weekly_totals = df.groupBy("week").agg(
        count("*").alias("rows"), F.sum("demand").alias("demand")
    )
    folds = weekly_totals.withColumn(
        "validation_week", explode(lit(list(validation_weeks)))
    )
    week = col("week")
    is_train = week < col("validation_week")
    is_validation = week == col("validation_week")
    summary = folds.groupBy("validation_week").agg(
        F.min(when(is_train, week)).alias("train_first_week"),
        F.max(when(is_train, week)).alias("train_last_week"),
        total(when(is_train, col("rows"))).alias("train_rows"),
        total(when(is_validation, col("rows"))).alias("validation_rows"),
        total(when(is_train, col("demand"))).alias("train_demand"),
        total(when(is_validation, col("demand"))).alias("validation_demand"),
    )
    return summary.filter((col("train_rows") > 0) & (col("validation_rows") > 0))
