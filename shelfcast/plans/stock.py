"""Reporting jobs for current stock levels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfcast.operators import stock
from shelfcast.sources.schema import PRODUCTS, STOCK, STORES
from shelfcast.sources.tables import read_table, read_tables


def stock_first_per_pair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate stock by store and product, keeping the first row in file order."""
    return stock.first_per_pair(read_table(spark, data_dir, STOCK))


def store_stock_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most and least stocked product for each store."""
    return stock.store_extremes(*read_tables(spark, data_dir, STOCK, PRODUCTS))


def top_stocked_products(
    spark: SparkSession, data_dir: str, count: int = 10
) -> DataFrame:
    """List the top products by total stock across stores, with the mean total per product."""
    return stock.top_products(*read_tables(spark, data_dir, STOCK, PRODUCTS), count)


def stock_by_city_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate stock by city and product name."""
    return stock.by_city_product(*read_tables(spark, data_dir, STOCK, PRODUCTS, STORES))


def out_of_stock_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the snapshot rows with zero stock."""
    return stock.out_of_stock(*read_tables(spark, data_dir, STOCK, PRODUCTS, STORES))
