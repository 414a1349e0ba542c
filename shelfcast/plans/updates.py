"""Streaming and incremental batch jobs that update persisted tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from shelfcast.operators import incremental
from shelfcast.operators.replenishment import with_target_demand
from shelfcast.plans.orders import prepare_latest_forecast
from shelfcast.plans.panels import read_histories
from shelfcast.session import resolve_output_folder
from shelfcast.settings import FOUR_LAGS, HISTORY, DateRange, FeatureSet
from shelfcast.sources.schema import DELIVERIES, ESTIMATES, PRODUCTS, SALES, STOCK
from shelfcast.sources.tables import read_table, read_tables, stream_table
from shelfcast.streaming import demand
from shelfcast.streaming.deliveries import sales_load_job
from shelfcast.streaming.orders import order_plan_job
from shelfcast.streaming.quality import sales_quality_job


def stream_weekly_demand(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update weekly demand from the sales stream, including late-arriving rows."""
    sales = stream_table(spark, data_dir, SALES)
    return demand.weekly_demand_job(
        sales, resolve_output_folder(spark, output_dir)
    ).catch_up()


def stream_sales_quality(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the daily counts of null, negative, late and duplicate sales rows."""
    sales = stream_table(spark, data_dir, SALES)
    return sales_quality_job(sales, resolve_output_folder(spark, output_dir)).catch_up()


def stream_csv_sales_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest each delivered sales file exactly once and return the load receipts."""
    deliveries = stream_table(spark, data_dir, DELIVERIES)
    return sales_load_job(
        deliveries, resolve_output_folder(spark, output_dir)
    ).catch_up()


def stream_next_week_baselines(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    history: DateRange = HISTORY,
) -> DataFrame:
    """Update next week's naive and moving-average forecasts for each series."""
    sales = stream_table(spark, data_dir, SALES)
    folder = resolve_output_folder(spark, output_dir)
    return demand.next_week_baselines_job(sales, folder, history).catch_up()


def stream_outlier_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    history: DateRange = HISTORY,
) -> DataFrame:
    """Update alerts for in-progress weeks whose sales exceed the series' upper outlier fence."""
    sales = stream_table(spark, data_dir, SALES)
    folder = resolve_output_folder(spark, output_dir)
    histories = read_histories(spark, data_dir, history)
    return demand.outlier_alerts_job(sales, histories, folder, history).catch_up()


def stream_estimate_accuracy(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update error metrics for the supplied median forecasts against actual sales."""
    sales = stream_table(spark, data_dir, SALES)
    folder = resolve_output_folder(spark, output_dir)
    estimates = read_table(spark, data_dir, ESTIMATES)
    return demand.estimate_accuracy_job(sales, estimates, folder).catch_up()


def stream_order_plan(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the order plan from the stock stream, using the latest supplied forecasts."""
    targets = with_target_demand(
        prepare_latest_forecast(*read_tables(spark, data_dir, ESTIMATES, PRODUCTS))
    )
    stock = stream_table(spark, data_dir, STOCK)
    return order_plan_job(
        stock, targets, resolve_output_folder(spark, output_dir)
    ).catch_up()


def panel_late_rows_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    history: DateRange = HISTORY,
) -> DataFrame:
    """Write the panel as of the start of its last week, then upsert the sales received since.

    Returns the merged panel, annotated with the changes made by the upsert.
    """
    sales = read_table(spark, data_dir, SALES)
    cutoff = history.weeks[-1]
    table = incremental.panel_table(
        spark, f"{resolve_output_folder(spark, output_dir)}/panel"
    )
    is_initial = _received_before(cutoff)
    update_id = f"since-{cutoff}"
    incremental.merge_into_panel(
        table, f"before-{cutoff}", sales.filter(is_initial), history
    )
    incremental.merge_into_panel(table, update_id, sales.filter(~is_initial), history)
    return incremental.panel_changes(table, update_id)


def weekly_feature_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    history: DateRange = HISTORY,
    features: FeatureSet = FOUR_LAGS,
) -> DataFrame:
    """Write the features as of one week before the history ends, then merge the remaining sales.

    Returns the current features, corrected for late-arriving sales, with new rows flagged.
    """
    sales = read_table(spark, data_dir, SALES)
    cutoff = history.weeks[-1]
    path = f"{resolve_output_folder(spark, output_dir)}/features"
    table = incremental.feature_table(spark, path, features)
    prior_range = history.extended(-1)
    is_initial = _received_before(cutoff) & (col("sale_date") <= prior_range.end)
    initial_id = f"before-{cutoff}"
    update_id = f"since-{cutoff}"
    incremental.merge_into_features(
        table, initial_id, sales.filter(is_initial), prior_range, features
    )
    incremental.merge_into_features(
        table, update_id, sales.filter(~is_initial), history, features
    )
    return incremental.with_is_new_flag(table, update_id).drop(
        "is_imputed", "net_units"
    )


def _received_before(cutoff: date) -> Column:
    return col("received_at") < lit(cutoff).cast("timestamp_ntz")
