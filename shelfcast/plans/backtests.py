"""Jobs that backtest baselines and supplied forecasts against the calendar panel."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from shelfcast.functions.newsvendor import ROUNDING_TOLERANCE
from shelfcast.operators import baselines, evaluation
from shelfcast.operators.histories import Histories
from shelfcast.operators.joins import with_city
from shelfcast.plans.panels import read_histories
from shelfcast.session import resolve_output_folder
from shelfcast.settings import DEFAULTS, RunSettings
from shelfcast.sources.schema import ESTIMATES, STORES
from shelfcast.sources.sinks import write_csv
from shelfcast.sources.tables import read_table


def backtest_folds(
    spark: SparkSession, data_dir: str, settings: RunSettings = DEFAULTS
) -> DataFrame:
    """Summarise each fold's training and validation rows, skipping the first week (no lag)."""
    histories = read_histories(spark, data_dir, settings.history)
    panel = histories.unfold(histories.observed[1:])
    return evaluation.fold_summary(panel, settings.validation_weeks)


def baseline_predictions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: RunSettings = DEFAULTS,
) -> DataFrame:
    """Write the naive and moving-average predictions for each series and validation week."""
    predictions = _load_baseline_predictions(spark, data_dir, settings)
    return write_csv(
        predictions, f"{resolve_output_folder(spark, output_dir)}/baseline_predictions"
    )


def baseline_backtest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: RunSettings = DEFAULTS,
) -> DataFrame:
    """Write baseline accuracy metrics per validation week as a benchmark for trained models."""
    metrics = evaluation.score(_load_baseline_predictions(spark, data_dir, settings))
    return write_csv(
        metrics, f"{resolve_output_folder(spark, output_dir)}/baseline_metrics"
    )


def accuracy_by_city_product(
    spark: SparkSession, data_dir: str, settings: RunSettings = DEFAULTS
) -> DataFrame:
    """Compute each baseline's error and bias by city and product."""
    stores = read_table(spark, data_dir, STORES)
    enriched = with_city(_load_baseline_predictions(spark, data_dir, settings), stores)
    by = ("model", "city", "product_id")
    return evaluation.score(enriched, by).select(
        *by, "mae", "wape", "bias", "actual_total", "n"
    )


def best_baseline_per_series(
    spark: SparkSession, data_dir: str, settings: RunSettings = DEFAULTS
) -> DataFrame:
    """Select the most accurate baseline for each series and use it to forecast the next week."""
    histories = read_histories(spark, data_dir, settings.history)
    return baselines.best_baseline(histories, settings.folds)


def recent_quantile_backtest(
    spark: SparkSession, data_dir: str, settings: RunSettings = DEFAULTS
) -> DataFrame:
    """Backtest each series' rolling empirical quantiles as a benchmark for P10 and P90."""
    histories = read_histories(spark, data_dir, settings.history)
    validation_slots = histories.observed[-settings.folds :]
    forecasts = baselines.recent_quantiles(
        histories, validation_slots, settings.quantiles
    )
    family = lit(f"recent_{baselines.RECENT_WEEKS}")
    predictions = evaluation.unpivot_quantile_forecasts(
        forecasts, family, settings.quantiles
    )
    # Interpolated quantiles are often integers up to floating-point error, so allow a tolerance.
    return evaluation.score(predictions, coverage_slack=ROUNDING_TOLERANCE)


def estimate_metrics(
    spark: SparkSession, data_dir: str, settings: RunSettings = DEFAULTS
) -> DataFrame:
    """Score the supplied forecasts against actual demand, per model, quantile and week."""
    histories = read_histories(spark, data_dir, settings.history)
    return evaluation.score(_load_estimate_predictions(spark, data_dir, histories))


def median_leaderboard(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: RunSettings = DEFAULTS,
) -> DataFrame:
    """Write the ranking of baselines and supplied median forecasts by mean weekly error."""
    leaderboard = _build_leaderboard(spark, data_dir, settings)
    return write_csv(
        leaderboard, f"{resolve_output_folder(spark, output_dir)}/median_leaderboard"
    )


def quantile_comparison(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: RunSettings = DEFAULTS,
    family: str = "planner",
) -> DataFrame:
    """Write the per-quantile ranking of the supplied forecasts in one model family."""
    ranking = evaluation.quantile_comparison(
        estimate_metrics(spark, data_dir, settings), family
    )
    return write_csv(
        ranking, f"{resolve_output_folder(spark, output_dir)}/quantile_comparison"
    )


def model_selection_ranking(
    spark: SparkSession, data_dir: str, settings: RunSettings = DEFAULTS
) -> DataFrame:
    """Rank the median forecasts by their error plus penalties for bias and instability."""
    return evaluation.selection_ranking(_build_leaderboard(spark, data_dir, settings))


def quantile_crossing_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often the supplied forecasts violate P10 <= P50 <= P90."""
    return evaluation.crossing_rate(
        read_table(spark, data_dir, ESTIMATES), ["model", "week"]
    )


def _load_baseline_predictions(
    spark: SparkSession, data_dir: str, settings: RunSettings
) -> DataFrame:
    histories = read_histories(spark, data_dir, settings.history)
    return baselines.baseline_predictions(histories, settings.folds)


def _load_estimate_predictions(
    spark: SparkSession, data_dir: str, histories: Histories
) -> DataFrame:
    forecasts = evaluation.with_actual_demand(
        read_table(spark, data_dir, ESTIMATES), histories
    )
    return evaluation.unpivot_quantile_forecasts(forecasts, col("model"))


def _build_leaderboard(
    spark: SparkSession, data_dir: str, settings: RunSettings
) -> DataFrame:
    histories = read_histories(spark, data_dir, settings.history).saved()
    predictions = baselines.baseline_predictions(histories, settings.folds).unionByName(
        _load_estimate_predictions(spark, data_dir, histories)
    )
    return evaluation.median_leaderboard(evaluation.score(predictions))
