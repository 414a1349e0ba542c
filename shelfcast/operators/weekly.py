"""Weekly tables with one row per series and week, enriched with product and store attributes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_max,
    array_min,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    flatten,
    isnotnull,
    lit,
    max_by,
    struct,
    unix_date,
    when,
)

from shelfcast.functions.newsvendor import margin_columns
from shelfcast.functions.numeric import total, zero_if_null
from shelfcast.functions.weeks import next_period, week_start
from shelfcast.operators.joins import (
    look_up,
    require_unique_keys,
    union_by_name,
    with_group_aggregates,
)
from shelfcast.session import materialize, run_concurrently
from shelfcast.settings import SERIES_KEY, DateRange
from shelfcast.sources.schema import PRODUCTS, STORES, require_columns

PRODUCT_ATTRIBUTES = ("product_name", "category", "unit_cost", "price", "holding_cost")
STORE_ATTRIBUTES = ("city", "store_size")
MARGINS = ("unit_margin", "margin_pct")
ATTRIBUTES = (*PRODUCT_ATTRIBUTES, *STORE_ATTRIBUTES, *MARGINS)
# Attributes inherited by rows imputed into an enriched table, grouped by dimension key.
INHERITED_ATTRIBUTES = {
    "product_id": ("product_name", "unit_cost", "price", "holding_cost", *MARGINS),
    "store_id": STORE_ATTRIBUTES,
}


def filter_date_range(sales: DataFrame, date_range: DateRange) -> DataFrame:
    """Return the sales rows within the date range, inclusive."""
    return sales.filter(col("sale_date").between(date_range.start, date_range.end))


def to_weekly_entries(sales: DataFrame, keys: Sequence[str] = SERIES_KEY) -> DataFrame:
    """Select the keys, ``week`` and ``net_units``, dropping sales rows with a null date or key."""
    for column in ("sale_date", *keys):
        sales = sales.filter(isnotnull(column))
    return sales.select(
        *keys,
        week_start("sale_date").alias("week"),
        zero_if_null("units").alias("net_units"),
    )


def weekly_totals(sales: DataFrame) -> DataFrame:
    """Compute ``row_count`` and ``net_units`` per observed series and week. Supports streaming."""
    return (
        to_weekly_entries(sales)
        .groupBy(*SERIES_KEY, "week")
        .agg(count("*").alias("row_count"), total("net_units").alias("net_units"))
    )


def require_unique_masters(products: DataFrame, stores: DataFrame) -> None:
    """Raise on duplicate product or store IDs, which would cause join fan-out."""
    run_concurrently(
        products.sparkSession,
        lambda: require_unique_keys(products, PRODUCTS.key, PRODUCTS.table),
        lambda: require_unique_keys(stores, STORES.key, STORES.table),
    )


def with_attributes(
    rows: DataFrame, products: DataFrame, stores: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Add product and store attributes and margins. ``scope`` lists additional join keys."""
    rows = look_up(rows, products, [*scope, "product_id"], *PRODUCT_ATTRIBUTES)
    return look_up(rows, stores, [*scope, "store_id"], *STORE_ATTRIBUTES).withColumns(
        margin_columns()
    )


def densify(weekly: DataFrame, date_range: DateRange) -> DataFrame:
    """Fill in the missing weeks of an enriched weekly table without reading the master tables.

    Imputed rows have zero demand and ``is_original`` set to false. Attributes are forward-filled
    and then backfilled within each series, falling back to the earliest value for the product or
    store. Raises if the table has duplicate rows for a series and week.
    """
    keys = [*SERIES_KEY, "week"]
    fill_cols = [name for columns in INHERITED_ATTRIBUTES.values() for name in columns]
    # Attributes rarely change, so use the few versions per series to avoid shuffling weekly rows.
    grouped = weekly.groupBy(*SERIES_KEY, *fill_cols).agg(
        collect_set("week").alias("weeks")
    )
    attribute_versions, _ = run_concurrently(
        weekly.sparkSession,
        lambda: materialize(grouped),
        lambda: require_unique_keys(weekly, keys, "the weekly table"),
    )
    missing_weeks = array_except(lit(date_range.weeks), flatten(collect_list("weeks")))
    gaps = attribute_versions.groupBy(*SERIES_KEY).agg(missing_weeks.alias("absent"))

    latest_prior_week = array_max(F.filter("weeks", lambda week: week < col("week")))
    fill_priority = struct(latest_prior_week, -unix_date(array_min("weeks")))
    imputed = (
        attribute_versions.join(gaps, list(SERIES_KEY))
        .withColumn("week", explode("absent"))
        .withColumn("nearness", fill_priority)
        .groupBy(*keys)
        .agg(
            *(
                max_by(c, when(isnotnull(c), col("nearness"))).alias(c)
                for c in fill_cols
            )
        )
    )
    dated_versions = attribute_versions.withColumn("week", array_min("weeks"))
    for id_col, columns in INHERITED_ATTRIBUTES.items():
        imputed = with_group_aggregates(
            imputed, [id_col], *map(_earliest_non_null, columns), over=dated_versions
        )
    imputed = imputed.select(
        *keys,
        lit(0.0).alias("demand"),
        lit(False).alias("is_original"),
        *(coalesce(name, f"_earliest_{name}").alias(name) for name in fill_cols),
    )
    leading_cols = [*keys, "demand", "is_original"]
    dense = union_by_name([weekly.withColumn("is_original", lit(True)), imputed])
    return dense.select(*leading_cols, *weekly.drop(*leading_cols).columns)


def append_next_period(panel: DataFrame, period_col: str = "week") -> DataFrame:
    """Append one row per series for the period after a stored panel's latest period.

    Each new row copies the series' latest row, with null demand. Periods may be dates, week labels
    or numbers.
    """
    require_columns(panel, [*SERIES_KEY, period_col, "demand"], "the panel")
    new_period = next_period(
        panel.select(F.max(period_col)).scalar(), panel.schema[period_col].dataType
    )
    latest_rows = panel.groupBy(*SERIES_KEY).agg(
        max_by(struct("*"), period_col).alias("last")
    )
    new_rows = (
        latest_rows.select("last.*").withColumn(period_col, new_period).drop("demand")
    )
    return union_by_name([panel, new_rows])


def _earliest_non_null(name: str) -> Column:
    """Return an aggregate for the earliest non-null value by week, taking the minimum on ties."""
    return F.min(when(isnotnull(name), struct("week", name)))[name].alias(
        f"_earliest_{name}"
    )
