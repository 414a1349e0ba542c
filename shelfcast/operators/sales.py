"""Summaries of the sales history.

Sales are pre-aggregated by store and product before joining the master tables, which reduces the
join input and avoids skew from high-volume series.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_get,
    bit_or,
    call_function,
    coalesce,
    col,
    count,
    count_distinct,
    date_add,
    date_sub,
    datediff,
    explode,
    isnotnull,
    lit,
    percentile_approx,
    pmod,
    sequence,
    theta_sketch_agg,
    theta_sketch_estimate,
    try_divide,
    weekofyear,
    when,
    xxhash64,
)

from shelfcast.functions.numeric import total
from shelfcast.functions.weeks import week_start
from shelfcast.operators.joins import look_up, look_up_all, with_city_and_name
from shelfcast.operators.profile import QUARTILES, moments, summary_columns
from shelfcast.operators.weekly import (
    PRODUCT_ATTRIBUTES,
    STORE_ATTRIBUTES,
    to_weekly_entries,
)
from shelfcast.settings import SERIES_KEY
from shelfcast.sources.schema import Sources

# A sketch of 2 ** 14 hashes is exact up to that many distinct values, with about 0.8% error above.
SKETCH_BITS = 14
# The relative rank error of approximate quantiles is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000
# Maximum number of weeks that fit in a 64-bit mask at one bit per day.
MAX_BUCKET_WEEKS = 9
_EPOCH_MONDAY = date(1970, 1, 5)


def aggregate_by_time_bucket(sales: DataFrame, weeks: int = 1) -> DataFrame:
    """Pre-aggregate sales by store, product and time bucket of the given number of weeks.

    Each bucket is identified by its ``start`` Monday. Null IDs and dates also form groups.
    ``days`` is a bitmask of the days with sales rows. Masks merge across stores with a bitwise OR,
    so distinct days can be counted without shuffling daily rows.
    """
    if not 1 <= weeks <= MAX_BUCKET_WEEKS:
        raise ValueError(f"weeks must lie between 1 and {MAX_BUCKET_WEEKS}")
    day_offset = pmod(datediff("sale_date", lit(_EPOCH_MONDAY)), lit(7 * weeks))
    return sales.groupBy(
        *SERIES_KEY, date_sub("sale_date", day_offset).alias("start")
    ).agg(
        count("*").alias("row_count"),
        F.sum("units").alias("units"),
        count("units").alias("units_count"),
        F.max("units").alias("units_max"),
        F.min("units").alias("units_min"),
        bit_or(call_function("shiftleft", lit(1).cast("bigint"), day_offset)).alias(
            "days"
        ),
    )


def distinct_sale_dates(totals: DataFrame) -> DataFrame:
    """Return each distinct ``sale_date`` in the output of :func:`aggregate_by_time_bucket`."""
    day_offset = explode(sequence(lit(0), lit(7 * MAX_BUCKET_WEEKS - 1)))
    return (
        totals.groupBy("start")
        .agg(bit_or("days").alias("days"))
        .withColumn("day", day_offset)
        .filter(bit_get("days", "day") == 1)
        .select(date_add("start", "day").alias("sale_date"))
    )


def non_null_counts() -> dict[str, Column]:
    """Return row (``*``) and non-null count aggregates over :func:`aggregate_by_time_bucket`."""
    keys = {"sale_date": "start", **{key: key for key in SERIES_KEY}}
    key_counts = {
        name: when(isnotnull(key), col("row_count")) for name, key in keys.items()
    }
    counts = {"*": "row_count", "units": "units_count", **key_counts}
    return {name: total(count_col) for name, count_col in counts.items()}


def date_coverage(sales: DataFrame) -> DataFrame:
    """Return one row with the first and last sale dates and the distinct day and week counts."""
    sale_dates = sales.select("sale_date").distinct()
    return sale_dates.agg(
        F.min("sale_date").alias("first_date"),
        F.max("sale_date").alias("last_date"),
        count("sale_date").alias("day_count"),
        count_distinct(week_start("sale_date")).alias("week_count"),
    )


def star_join(sources: Sources) -> DataFrame:
    """Join sales to products, stores and stock. Sales rows repeat per matching stock record."""
    df = sources.sales.select("sale_date", *SERIES_KEY, "units")
    # Stock is the largest lookup table, so join it first while the rows are still narrow.
    df = look_up_all(df, sources.stock, SERIES_KEY, "stock")
    df = look_up(df, sources.stores, ["store_id"], *STORE_ATTRIBUTES)
    df = look_up(df, sources.products, ["product_id"], *PRODUCT_ATTRIBUTES)
    return df.select(
        "sale_date",
        *SERIES_KEY,
        "units",
        *PRODUCT_ATTRIBUTES,
        *STORE_ATTRIBUTES,
        "stock",
        weekofyear("sale_date").alias("iso_week"),
    )


def by_city_product(
    totals: DataFrame, products: DataFrame, stores: DataFrame
) -> DataFrame:
    """Summarise units per sales row and count days with sales, by city and product name.

    ``totals`` is the output of :func:`aggregate_by_time_bucket` with any bucket size.
    """
    unit_aggs = (
        F.sum("units").alias("units"),
        F.sum("units_count").alias("units_count"),
        F.max("units_max").alias("units_max"),
        F.min("units_min").alias("units_min"),
    )
    summary = (
        with_city_and_name(totals, products, stores)
        .groupBy("city", "product_name", "start")
        .agg(*unit_aggs, bit_or("days").alias("days"))
        .groupBy("city", "product_name")
        .agg(*unit_aggs, total(bit_count("days")).alias("selling_days"))
    )
    return summary.select(
        "city",
        "product_name",
        coalesce("units", lit(0.0)).alias("units_total"),
        try_divide("units", "units_count").alias("units_mean"),
        "units_max",
        "units_min",
        "selling_days",
    )


def weekly_by_city_product(
    totals: DataFrame, products: DataFrame, stores: DataFrame
) -> DataFrame:
    """Sum net units by week, city and product name.

    ``totals`` is the output of :func:`aggregate_by_time_bucket` with one-week buckets.
    """
    weekly = (
        with_city_and_name(totals.filter(isnotnull("start")), products, stores)
        .groupBy(col("start").alias("week"), "city", "product_name")
        .agg(total("units").alias("units"))
    )
    iso_week = weekofyear("week").alias("iso_week")
    return weekly.select("week", iso_week, "city", "product_name", "units")


def approx_weekly_cardinalities(sales: DataFrame) -> DataFrame:
    """Return each week's exact row count and approximate distinct store, product and series counts.

    A theta sketch keeps the smallest hashes, so duplicates and row order do not affect estimates.
    """
    keys_by_entity = {
        "stores": ["store_id"],
        "products": ["product_id"],
        "series": SERIES_KEY,
    }
    estimates = (
        theta_sketch_estimate(theta_sketch_agg(xxhash64(*keys), SKETCH_BITS)).alias(
            name
        )
        for name, keys in keys_by_entity.items()
    )
    return (
        to_weekly_entries(sales)
        .groupBy("week")
        .agg(count("*").alias("row_count"), *estimates)
    )


def approx_units_summary(sales: DataFrame, stores: DataFrame) -> DataFrame:
    """Return exact summary statistics and approximate quartiles of units per sales row, by city."""
    store_cities = stores.filter(isnotnull("city")).select("store_id", "city")
    quartiles = percentile_approx("units", list(QUARTILES.values()), QUANTILE_ACCURACY)
    summary = (
        sales.filter(isnotnull("units"))
        .join(store_cities, "store_id")
        .groupBy("city")
        .agg(*moments("units", "units"), quartiles.alias("quartiles"))
    )
    quartile_cols = {
        f"units_{name}": col("quartiles")[i] for i, name in enumerate(QUARTILES)
    }
    return summary.withColumns(quartile_cols).select("city", *summary_columns("units"))
