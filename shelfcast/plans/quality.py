"""Data quality reporting jobs for the source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfcast.operators import quality
from shelfcast.settings import HISTORY, DateRange
from shelfcast.sources.schema import PRODUCTS, SALES, STOCK, STORES
from shelfcast.sources.tables import read_sources, read_table, read_tables


def source_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null dates, negative amounts and duplicate keys in the four source tables."""
    return quality.quality_report(read_sources(spark, data_dir))


def sales_integrity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls, duplicate rows and distinct ids in sales, and products priced below cost."""
    return quality.integrity_report(*read_tables(spark, data_dir, SALES, PRODUCTS))


def join_key_violations(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """List duplicate product, store and stock keys, which would cause join fan-out."""
    specs = (PRODUCTS, STORES, STOCK)
    return quality.key_violations(
        dict(zip(specs, read_tables(spark, data_dir, *specs))), strict
    )


def unmatched_keys_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List store and product ids in sales and stock that are missing from the master tables."""
    return quality.unmatched_keys(read_sources(spark, data_dir))


def sales_row_reconciliation(
    spark: SparkSession, data_dir: str, history: DateRange = HISTORY
) -> DataFrame:
    """Reconcile sales with the weekly panel, reporting row counts and units by outcome."""
    return quality.reconcile_sales(read_table(spark, data_dir, SALES), history)
