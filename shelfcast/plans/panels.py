"""Jobs that aggregate daily sales into weekly panels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, when

from shelfcast.operators import weekly
from shelfcast.operators.histories import (
    Histories,
    build_calendar_histories,
    build_grid_histories,
)
from shelfcast.session import materialize, resolve_output_folder
from shelfcast.settings import HISTORY, SERIES_KEY, DateRange
from shelfcast.sources.schema import GRID_SALES, PRODUCTS, SALES, STORES
from shelfcast.sources.sinks import write_parquet
from shelfcast.sources.tables import read_table, read_tables

PANEL_COLUMNS = (*SERIES_KEY, "week", "demand", "is_imputed", *weekly.ATTRIBUTES)


def calendar_panel(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    history: DateRange = HISTORY,
) -> DataFrame:
    """Write the dense store-product-week panel with product and store attributes."""
    histories = read_enriched_histories(spark, data_dir, history)
    return write_panel(histories, resolve_output_folder(spark, output_dir))


def panel_with_next_week(
    spark: SparkSession, data_dir: str, history: DateRange = HISTORY
) -> DataFrame:
    """Return the calendar panel plus a next-week row per series with null demand and category."""
    histories = read_enriched_histories(spark, data_dir, history)
    extended_panel = histories.unfold(range(histories.upcoming.stop)).select(
        *PANEL_COLUMNS
    )
    return extended_panel.withColumn(
        "category", when(isnotnull("demand"), col("category"))
    )


def sparse_weekly_sales(
    spark: SparkSession, data_dir: str, history: DateRange = HISTORY
) -> DataFrame:
    """Return weekly net sales with product and store attributes.

    Missing weeks are not filled, and product returns can make demand negative.
    """
    totals = weekly.weekly_totals(
        weekly.filter_date_range(read_table(spark, data_dir, SALES), history)
    )
    net_sales = totals.select(*SERIES_KEY, "week", col("net_units").alias("demand"))
    return weekly.with_attributes(net_sales, *_read_masters(spark, data_dir))


def densified_weekly_sales(
    spark: SparkSession, data_dir: str, history: DateRange = HISTORY
) -> DataFrame:
    """Densify the sparse weekly sales, filling gaps from adjacent rows."""
    return weekly.densify(
        materialize(sparse_weekly_sales(spark, data_dir, history)), history
    )


def cartesian_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return demand for the cross join of observed weeks, stores and products.

    Includes store-product pairs with no sales.
    """
    return (
        read_grid(spark, data_dir).unfold().select("week_label", *SERIES_KEY, "demand")
    )


def read_histories(
    spark: SparkSession, data_dir: str, history: DateRange = HISTORY
) -> Histories:
    """Build the calendar panel from the sales in ``data_dir``."""
    return build_calendar_histories(read_table(spark, data_dir, SALES), history)


def read_enriched_histories(
    spark: SparkSession, data_dir: str, history: DateRange
) -> Histories:
    """Build the calendar panel with product and store attributes. Fails on duplicate master IDs."""
    histories = read_histories(spark, data_dir, history)
    return histories.transform(weekly.with_attributes, *_read_masters(spark, data_dir))


def read_grid(spark: SparkSession, data_dir: str) -> Histories:
    """Build the grid panel from the sales in ``data_dir``, which may use week labels or dates."""
    return build_grid_histories(read_table(spark, data_dir, GRID_SALES))


def write_panel(histories: Histories, output_path: str) -> DataFrame:
    """Write a calendar panel with its attributes to Parquet."""
    panel = histories.spread().unfold().select(*PANEL_COLUMNS)
    return write_parquet(panel, f"{output_path}/weekly_panel")


def _read_masters(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    products, stores = read_tables(spark, data_dir, PRODUCTS, STORES)
    weekly.require_unique_masters(products, stores)
    return products, stores
