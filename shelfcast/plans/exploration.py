"""Jobs that take a first look at the sources, one by one or all in a single run."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from shelfcast.operators import outliers, profile, sales
from shelfcast.operators.joins import union_by_name
from shelfcast.plans.panels import read_histories
from shelfcast.plans.stock import (
    stock_by_city_product,
    store_stock_extremes,
    top_stocked_products,
)
from shelfcast.session import resolve_output_folder, run_concurrently
from shelfcast.settings import HISTORY, DateRange
from shelfcast.sources.schema import PRODUCTS, SALES, STOCK, STORES
from shelfcast.sources.sinks import write_parquet, write_scratch
from shelfcast.sources.tables import read_sources, read_table, read_tables

_CITY_PRODUCT = ("city", "product_name")


def exploratory_analysis_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write every profile and summary as a table named after its job.

    Returns the weeks with unusual sales per city and product, which are written as well. The sales
    are read once, into weekly totals that serve all reports.
    """
    folder = resolve_output_folder(spark, output_dir)
    sources = read_sources(spark, data_dir)
    masters = (sources.products, sources.stores)

    def write_as(job: Callable, rows: DataFrame) -> DataFrame:
        return write_parquet(rows, f"{folder}/{job.__name__}")

    def write_report(job: Callable) -> DataFrame:
        return write_as(job, job(spark, data_dir))

    def write_unusual_weeks(totals: DataFrame) -> DataFrame:
        weekly = sales.weekly_by_city_product(totals, *masters)
        weekly = write_as(weekly_city_product_sales, weekly).drop("iso_week")
        unusual = outliers.filter_outlier_weeks(weekly, _CITY_PRODUCT, "units")
        fences = outliers.fence_report(weekly, _CITY_PRODUCT, "units")
        return run_concurrently(
            spark,
            partial(write_parquet, unusual, f"{folder}/unusual_city_weeks"),
            partial(write_as, weekly_sales_fences, fences),
        )[0]

    def write_sales_reports() -> DataFrame:
        totals = write_scratch(sales.aggregate_by_time_bucket(sources.sales))
        profiles = (
            (
                profile.profile_from_aggregates(
                    totals, spec, dict(rows.dtypes), sales.non_null_counts()
                )
                if spec is SALES
                else profile.profile_columns(rows, spec)
            )
            for spec, rows in sources.by_spec().items()
        )
        return run_concurrently(
            spark,
            partial(write_unusual_weeks, totals),
            partial(
                write_as, sales_by_city_product, sales.by_city_product(totals, *masters)
            ),
            partial(
                write_as,
                sales_date_coverage,
                sales.date_coverage(sales.distinct_sale_dates(totals)),
            ),
            partial(write_as, source_column_profile, union_by_name(profiles)),
        )[0]

    reports = (
        store_size_summary,
        stores_per_city,
        source_cardinalities,
        source_distinct_values,
        catalog_extremes,
        store_stock_extremes,
        top_stocked_products,
        stock_by_city_product,
    )
    writers = (partial(write_report, job) for job in reports)
    return run_concurrently(spark, write_sales_reports, *writers)[0]


def source_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show each source column's type, row count and number of filled values."""
    tables = read_sources(spark, data_dir).by_spec()
    return union_by_name(
        profile.profile_columns(rows, spec) for spec, rows in tables.items()
    )


def source_cardinalities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the different products, categories, stores and cities."""
    counted = {
        PRODUCTS: ["product_id", "category"],
        STORES: ["store_id", "city"],
        STOCK: ["store_id"],
    }
    tables = zip(counted, read_tables(spark, data_dir, *counted))
    return union_by_name(
        profile.cardinalities(rows, spec, counted[spec]) for spec, rows in tables
    )


def source_distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the product names, categories, stores and cities in the master tables."""
    products, stores = read_tables(spark, data_dir, PRODUCTS, STORES)
    names = profile.value_counts(products, ["product_name", "category"])
    return names.unionByName(profile.value_counts(stores, ["store_id", "city"]))


def catalog_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the highest and lowest cost, price and holding cost, and the products that have them."""
    return profile.catalog_extremes(read_table(spark, data_dir, PRODUCTS))


def stores_per_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank cities by their number of stores."""
    return profile.stores_per_city(read_table(spark, data_dir, STORES))


def store_size_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Describe floor area for the whole chain and for each city."""
    return profile.store_size_summary(read_table(spark, data_dir, STORES))


def sales_date_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the period that the sales cover, in dates, days and weeks."""
    return sales.date_coverage(read_table(spark, data_dir, SALES))


def sales_star_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one wide table of every sales row with its product, store and stock."""
    return sales.star_join(read_sources(spark, data_dir))


def sales_by_city_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise units and selling days per city and product name."""
    rows, *masters = read_tables(spark, data_dir, SALES, PRODUCTS, STORES)
    return sales.by_city_product(
        sales.aggregate_by_time_bucket(rows, sales.MAX_BUCKET_WEEKS), *masters
    )


def weekly_city_product_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total the units sold per week, city and product name."""
    rows, *masters = read_tables(spark, data_dir, SALES, PRODUCTS, STORES)
    return sales.weekly_by_city_product(sales.aggregate_by_time_bucket(rows), *masters)


def weekly_sales_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the limits of normal weekly sales per city and product, and count the weeks outside."""
    return outliers.fence_report(
        weekly_city_product_sales(spark, data_dir), _CITY_PRODUCT, "units"
    )


def weekly_sales_bands(
    spark: SparkSession,
    data_dir: str,
    city: str | None = None,
    product_name: str | None = None,
) -> DataFrame:
    """Every week's sales inside the band of normal ones, to chart a city and product over time.

    Naming a ``city`` or ``product_name`` keeps only that one.
    """
    weekly = weekly_city_product_sales(spark, data_dir)
    for column, wanted in zip(_CITY_PRODUCT, (city, product_name)):
        if wanted is not None:
            weekly = weekly.filter(weekly[column] == wanted)
    return outliers.flag_outlier_weeks(weekly, _CITY_PRODUCT, "units")


def series_outlier_weeks(
    spark: SparkSession, data_dir: str, history: DateRange = HISTORY
) -> DataFrame:
    """Find each series' unusually low or high weeks, as hints of stock-outs or campaigns."""
    return outliers.find_series_outliers(read_histories(spark, data_dir, history))


def approx_weekly_cardinalities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many stores, products and series report each week, to spot missing uploads."""
    return sales.approx_weekly_cardinalities(read_table(spark, data_dir, SALES))


def approx_demand_fences(
    spark: SparkSession, data_dir: str, history: DateRange = HISTORY
) -> DataFrame:
    """Estimate each product's chain-wide limits of normal demand, and count the weeks outside."""
    panel = read_histories(spark, data_dir, history).unfold()
    return outliers.approx_fence_report(panel, ["product_id"], "demand")


def approx_units_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Describe the units of single sales rows per city, with approximate quartiles."""
    return sales.approx_units_summary(*read_tables(spark, data_dir, SALES, STORES))
