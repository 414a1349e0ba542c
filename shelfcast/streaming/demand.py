"""Weekly demand, baseline forecasts, alerts and forecast accuracy from a stream of sales.

Spark's state store holds the running sums, and each micro-batch emits only the updated keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    date_add,
    explode,
    isnotnull,
    lit,
    when,
)

from shelfcast.functions.numeric import floor_at_zero, positive_part, total
from shelfcast.operators.baselines import BASELINE_WEEKS
from shelfcast.operators.evaluation import score
from shelfcast.operators.histories import Histories
from shelfcast.operators.joins import hint_shuffle_join
from shelfcast.operators.outliers import with_fences
from shelfcast.operators.weekly import (
    to_weekly_entries,
    weekly_totals,
    filter_date_range,
)
from shelfcast.settings import SERIES_KEY, DateRange
from shelfcast.sources.keyed_table import KeyedTable
from shelfcast.streaming.job import StreamJob, distinct_dates

_WEEK_KEY = [*SERIES_KEY, "week"]
_WEEK_SCHEMA = "store_id string, product_id string, week date"


def weekly_demand_job(sales_df: DataFrame, folder: str) -> StreamJob:
    """Maintain the row count, net units and demand per series and week."""
    schema = f"{_WEEK_SCHEMA}, row_count bigint, net_units double, demand double"
    table = KeyedTable(
        sales_df.sparkSession, f"{folder}/weekly_demand", schema, _WEEK_KEY
    )
    weekly_df = weekly_totals(sales_df).withColumn("demand", floor_at_zero("net_units"))
    return StreamJob(weekly_df, table.merge, table, folder)


def next_week_baselines_job(
    sales_df: DataFrame, folder: str, history: DateRange
) -> StreamJob:
    """Maintain each series' naive and moving-average forecasts for the week after ``history``.

    The state is one row per series, holding a sum for each week in the lookback window.
    """
    column_by_window = {
        window: "lag_1" if window == 1 else f"mean_{window}"
        for window in BASELINE_WEEKS.values()
    }
    recent_weeks = history.weeks[-max(column_by_window) :]
    weekly_sums = (
        total(when(col("week") == week, col("net_units"))) for week in recent_weeks
    )
    demands = [floor_at_zero(units) for units in weekly_sums]
    moving_averages = (
        (sum(demands[-window:]) / len(demands[-window:])).alias(name)
        for window, name in column_by_window.items()
    )
    forecasts_df = (
        to_weekly_entries(filter_date_range(sales_df, history))
        .groupBy(*SERIES_KEY)
        .agg(lit(history.next_week).alias("week"), *moving_averages)
    )
    columns = ["week date, store_id string, product_id string"]
    schema = ", ".join(
        [*columns, *(f"{name} double" for name in column_by_window.values())]
    )
    table = KeyedTable(sales_df.sparkSession, f"{folder}/baselines", schema, SERIES_KEY)
    return StreamJob(forecasts_df, table.merge, table, folder)


def outlier_alerts_job(
    sales_df: DataFrame, history_panel: Histories, folder: str, history: DateRange
) -> StreamJob:
    """Maintain alerts for weeks after ``history`` whose sales exceed their series' upper fence.

    Fences are computed from ``history_panel`` and persisted on the first run, so they stay fixed.
    An alert is deleted when returns bring the week's net sales back within the fence.
    """
    spark = sales_df.sparkSession
    fence_schema = "store_id string, product_id string, upper_fence double"
    fences_table = KeyedTable(spark, f"{folder}/fences", fence_schema, SERIES_KEY)
    fences_table.merge("history", with_fences(history_panel.rows, "demands"))
    alert_schema = f"{_WEEK_SCHEMA}, units double, upper_fence double"
    alerts_table = KeyedTable(spark, f"{folder}/alerts", alert_schema, _WEEK_KEY)

    def process_batch(load_id: str, batch_df: DataFrame) -> None:
        units_df = hint_shuffle_join(batch_df.withColumnRenamed("net_units", "units"))
        joined_df = fences_table.read().join(units_df, list(SERIES_KEY))
        is_outlier = col("units") > col("upper_fence")
        resolved_df = alerts_table.read(before=load_id).join(
            joined_df.filter(~is_outlier), _WEEK_KEY, "left_semi"
        )
        alerts_table.merge(load_id, joined_df.filter(is_outlier), removed=resolved_df)

    weekly_df = weekly_totals(sales_df.filter(col("sale_date") > history.end))
    return StreamJob(weekly_df, process_batch, alerts_table, folder)


def estimate_accuracy_job(
    sales_df: DataFrame, estimates_df: DataFrame, folder: str
) -> StreamJob:
    """Maintain error metrics for static median estimates per model and week.

    Each estimate is evaluated over the seven days starting at its ``week``; demand is zero until
    sales arrive. A micro-batch rescores only the weeks whose demand it updated.
    """
    spark = sales_df.sparkSession
    medians_df = estimates_df.filter(isnotnull("demand_p50")).withColumns(
        {"prediction": floor_at_zero("demand_p50"), "quantile": lit(0.5)}
    )
    actuals_table = KeyedTable(
        spark, f"{folder}/actuals", f"{_WEEK_SCHEMA}, net_units double", _WEEK_KEY
    )
    schema = (
        "model string, week date, n bigint, mae double, wape double, bias double, "
        "actual_total double"
    )
    accuracy_table = KeyedTable(spark, f"{folder}/accuracy", schema, ["model", "week"])

    def rescore_weeks(load_id: str, weeks: list) -> None:
        week_filter = col("week").isin(weeks)
        actuals_df = hint_shuffle_join(actuals_table.read().filter(week_filter))
        joined_df = medians_df.filter(week_filter).join(actuals_df, _WEEK_KEY, "left")
        accuracy_table.merge(
            load_id, score(joined_df.withColumn("demand", positive_part("net_units")))
        )

    def process_batch(load_id: str, batch_df: DataFrame) -> None:
        actuals_table.merge(load_id, batch_df.sortWithinPartitions("week"))
        rescore_weeks(load_id, distinct_dates(batch_df, "week"))

    estimate_weeks = distinct_dates(medians_df, "week")
    rescore_weeks("no-sales", estimate_weeks)
    # Only seven rows per estimated week, so the calendar is small enough to broadcast.
    calendar_df = (
        spark.range(7, numPartitions=1)
        .withColumn("week", explode(lit(estimate_weeks).cast("array<date>")))
        .select("week", date_add("week", col("id").cast("int")).alias("sale_date"))
    )
    weekly_df = (
        sales_df.dropna(subset=list(SERIES_KEY))
        .join(broadcast(calendar_df), "sale_date")
        .groupBy(*_WEEK_KEY)
        .agg(total("units").alias("net_units"))
    )
    return StreamJob(weekly_df, process_batch, accuracy_table, folder)
