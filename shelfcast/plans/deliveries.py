"""Ingestion jobs for franchise CSV deliveries. Each delivery folder is processed independently."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from shelfcast.functions.numeric import zero_if_null
from shelfcast.operators import quality
from shelfcast.operators.histories import build_calendar_histories
from shelfcast.operators.joins import look_up, union_by_name
from shelfcast.operators.weekly import with_attributes
from shelfcast.plans.panels import PANEL_COLUMNS
from shelfcast.session import materialize, resolve_output_folder, run_concurrently
from shelfcast.settings import HISTORY, SERIES_KEY, DateRange
from shelfcast.sources.deliveries import (
    DELIVERY_KEY,
    check_folders,
    check_headers,
    header_rejections,
    load_files,
    load_folders,
    load_strict,
    duplicate_id_rejections,
    without_rejected,
)
from shelfcast.sources.schema import (
    DELIVERIES,
    PRODUCTS,
    SALES,
    STORES,
    Sources,
    SourceSpec,
)
from shelfcast.sources.sinks import write_csv, write_parquet
from shelfcast.sources.tables import read_table, table_path


def csv_header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate that each delivery has the four source files and their required columns."""
    return check_folders(read_table(spark, data_dir, DELIVERIES))


def csv_sales_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load all sales files into one typed Parquet table and report rejected files."""
    output_path = resolve_output_folder(spark, output_dir)
    deliveries = read_table(spark, data_dir, DELIVERIES)
    rejected = header_rejections(check_headers(deliveries, [SALES]))
    sales, _ = run_concurrently(
        spark,
        partial(
            write_parquet, load_files(deliveries, SALES), table_path(output_path, SALES)
        ),
        partial(write_csv, rejected, f"{output_path}/rejected"),
    )
    return sales


def csv_four_source_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load complete deliveries into four typed Parquet tables and report rejected deliveries.

    Returns row counts and data quality metrics for each loaded delivery.
    """
    output_path = resolve_output_folder(spark, output_dir)
    deliveries = read_table(spark, data_dir, DELIVERIES)
    rejected = write_csv(
        header_rejections(check_folders(deliveries)), f"{output_path}/rejected"
    )
    accepted = without_rejected(deliveries, rejected)
    written_sources = _write_sources(load_folders(accepted).by_spec(), output_path)
    metrics = quality.source_counters(written_sources, DELIVERY_KEY)
    accepted_keys = accepted.select(*DELIVERY_KEY).distinct()
    return accepted_keys.join(metrics, list(DELIVERY_KEY), "left").fillna(0)


def csv_strict_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load sales, stock and products, rejecting deliveries with missing files or unparseable dates.

    Returns each delivery's status and, if it was loaded, its integrity metrics.
    """
    status, sources = load_strict(read_table(spark, data_dir, DELIVERIES))
    written_sources = _write_sources(
        sources.by_spec(), resolve_output_folder(spark, output_dir)
    )
    metrics = quality.integrity_counters(
        written_sources.sales, written_sources.products, DELIVERY_KEY
    )
    metric_names = (
        "sales_rows",
        "distinct_stores",
        "distinct_products",
        "price_below_cost",
    )
    metric_exprs = {
        name: when(col("status") == "ok", zero_if_null(name)) for name in metric_names
    }
    return look_up(status, metrics, DELIVERY_KEY, *metric_names).withColumns(
        metric_exprs
    )


def csv_to_panel_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    history: DateRange = HISTORY,
) -> DataFrame:
    """Write each delivery's weekly panel, enriched with that delivery's master data.

    Deliveries with a missing file, missing column or duplicate master ID are reported and excluded.
    """
    output_path = resolve_output_folder(spark, output_dir)
    deliveries = read_table(spark, data_dir, DELIVERIES)
    sources = load_folders(deliveries)
    products, stores = run_concurrently(
        spark,
        partial(materialize, sources.products),
        partial(materialize, sources.stores),
    )
    rejections = (
        header_rejections(check_folders(deliveries)),
        duplicate_id_rejections(products, PRODUCTS),
        duplicate_id_rejections(stores, STORES),
    )
    rejected = write_csv(union_by_name(rejections), f"{output_path}/rejected")
    histories = (
        build_calendar_histories(sources.sales, history, [*DELIVERY_KEY, *SERIES_KEY])
        .transform(without_rejected, rejected)
        .transform(with_attributes, products, stores, DELIVERY_KEY)
    )
    panel = (
        histories.spread()
        .unfold()
        .select(*DELIVERY_KEY, *PANEL_COLUMNS)
        .drop("category")
    )
    return write_parquet(panel, f"{output_path}/weekly_panel")


def _write_sources(tables: Mapping[SourceSpec, DataFrame], output_path: str) -> Sources:
    writers = (
        partial(write_parquet, tables[spec], table_path(output_path, spec))
        for spec in tables
    )
    return Sources(*run_concurrently(tables[SALES].sparkSession, *writers))
