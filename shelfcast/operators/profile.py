"""Data profiling for the source tables: column statistics, value counts and master data."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    asc,
    avg,
    broadcast,
    col,
    collect_list,
    count,
    count_distinct,
    desc,
    inline,
    isnotnull,
    lit,
    sort_array,
    stddev_samp,
    struct,
)

from shelfcast.operators.ranking import exact_quantiles, with_row_number
from shelfcast.sources.schema import SourceSpec

MEASURES = ("unit_cost", "price", "holding_cost")
QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}


def profile_columns(df: DataFrame, spec: SourceSpec) -> DataFrame:
    """Return each data column's type, row count and non-null count, computed in one pass."""
    counts = {name: count(name) for name in ("*", *spec.columns)}
    return profile_from_aggregates(df, spec, dict(df.dtypes), counts)


def profile_from_aggregates(
    df: DataFrame,
    spec: SourceSpec,
    dtypes: Mapping[str, str],
    counts: Mapping[str, Column],
) -> DataFrame:
    """Build the :func:`profile_columns` result from row (``*``) and per-column count aggregates."""
    column_stats = (
        struct(
            lit(spec.table).alias("table_name"),
            lit(name).alias("column_name"),
            lit(dtypes[name]).alias("data_type"),
            counts["*"].alias("row_count"),
            counts[name].alias("non_null_count"),
        )
        for name in spec.columns
    )
    return df.agg(array(*column_stats).alias("columns")).select(inline("columns"))


def cardinalities(df: DataFrame, spec: SourceSpec, columns: Sequence[str]) -> DataFrame:
    """Return the exact count of distinct non-null values in each given column."""
    counts = df.agg(
        lit(spec.table).alias("table_name"),
        *(count_distinct(c).alias(c) for c in columns),
    )
    return counts.unpivot("table_name", list(columns), "column_name", "distinct_count")


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count the rows for each non-null value in the given string columns."""
    return (
        df.unpivot([], list(columns), "column_name", "column_value")
        .filter(isnotnull("column_value"))
        .groupBy("column_name", "column_value")
        .agg(count("*").alias("row_count"))
    )


def catalog_extremes(products: DataFrame) -> DataFrame:
    """Return the max and min unit cost, price and holding cost, with all matching product names."""
    extreme_structs = (
        struct(
            lit(measure).alias("measure"),
            lit(extreme).alias("extreme"),
            agg_func(measure).alias("amount"),
        )
        for measure in MEASURES
        for extreme, agg_func in (("max", F.max), ("min", F.min))
    )
    extremes = products.agg(array(*extreme_structs).alias("ends")).select(
        inline("ends")
    )
    amounts = products.unpivot("product_name", list(MEASURES), "measure", "amount")
    # Broadcast the six extreme rows. Union them back in so an all-null measure keeps its two rows.
    matching_products = amounts.join(broadcast(extremes), ["measure", "amount"])
    product_names = array_join(sort_array(collect_list("product_name")), ", ")
    return (
        matching_products.unionByName(extremes, allowMissingColumns=True)
        .groupBy("measure", "extreme", "amount")
        .agg(product_names.alias("product_names"))
    )


def stores_per_city(stores: DataFrame) -> DataFrame:
    """Rank cities by store count, breaking ties by name."""
    store_counts = (
        stores.filter(isnotnull("city"))
        .groupBy("city")
        .agg(count_distinct("store_id").alias("store_count"))
    )
    ranked = with_row_number(store_counts, [desc("store_count"), asc("city")], "place")
    return ranked.withColumn("place", col("place").cast("int"))


def moments(value_col: str, prefix: str) -> list[Column]:
    """Return count, mean, sample standard deviation, min and max aggregates, ignoring nulls."""
    return [
        count(value_col).alias("n"),
        avg(value_col).alias(f"{prefix}_mean"),
        stddev_samp(value_col).alias(f"{prefix}_std"),
        F.min(value_col).alias(f"{prefix}_min"),
        F.max(value_col).alias(f"{prefix}_max"),
    ]


def summary_columns(prefix: str) -> list[str]:
    """Return the column names of a numeric summary in output order."""
    return [
        "n",
        *(f"{prefix}_{name}" for name in ("mean", "std", "min", *QUARTILES, "max")),
    ]


def store_size_summary(stores: DataFrame) -> DataFrame:
    """Return summary statistics and exact quartiles of store size, overall and per city."""
    by = ["scope", "city"]
    aggregates = moments("store_size", "size")
    overall_labels = {"scope": lit("all"), "city": lit("ALL")}
    city_stores = stores.filter(isnotnull("city")).withColumn("scope", lit("city"))
    levels = {f"size_{name}": level for name, level in QUARTILES.items()}
    scoped_stores = stores.withColumns(overall_labels).unionByName(city_stores)
    return (
        stores.agg(*aggregates)
        .withColumns(overall_labels)
        .unionByName(city_stores.groupBy(*by).agg(*aggregates))
        .join(exact_quantiles(scoped_stores, by, "store_size", levels), by, "left")
        .select(*by, *summary_columns("size"))
    )
