"""Build replenishment orders from quantile forecasts and evaluate the cost of ordering rules."""

from __future__ import annotations

import math
from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    greatest,
    isnotnull,
    lit,
    sort_array,
    when,
)

from shelfcast.functions import newsvendor
from shelfcast.functions.numeric import finite, positive_part, total, zero_if_null
from shelfcast.functions.quantiles import (
    all_not_null,
    quantile_columns,
    quantile_labels,
)
from shelfcast.operators.joins import (
    look_up,
    look_up_all,
    require_unique_keys,
    hint_shuffle_join,
    with_city,
)
from shelfcast.operators.stock import with_usable_stock
from shelfcast.settings import QUANTILES, SERIES_KEY
from shelfcast.sources.schema import ESTIMATES, require_columns

PRICES = ("price", "unit_cost", "holding_cost")


def filter_latest_week(forecasts: DataFrame) -> DataFrame:
    """Return the forecasts for the latest week in the table."""
    return forecasts.filter(col("week") == forecasts.select(F.max("week")).scalar())


def repair_quantiles(
    forecasts: DataFrame, quantiles: Sequence[float] = QUANTILES
) -> DataFrame:
    """Floor each row's quantiles at 0 and sort them, nulls last.

    Sorting crossed quantiles never increases their estimation error (Chernozhukov, Fernández-Val
    and Galichon, 2010).
    """
    columns = quantile_columns(quantiles)
    # sort_array puts nulls first, so temporarily replace them with infinity.
    values = (greatest(coalesce(column, lit(math.inf)), lit(0)) for column in columns)
    sorted_quantiles = {
        column: finite(col("_ordered")[i]) for i, column in enumerate(columns)
    }
    with_sorted_array = forecasts.withColumn("_ordered", sort_array(array(*values)))
    return with_sorted_array.withColumns(sorted_quantiles).drop("_ordered")


def fill_missing_quantile_columns(forecasts: DataFrame) -> DataFrame:
    """Default a missing P10 or P90 column to the median. Raise if the median column is missing."""
    low, median, high = quantile_columns(QUANTILES)
    require_columns(forecasts, [median], "the forecast")
    fallbacks = [
        col(median).alias(name) for name in (low, high) if name not in forecasts.columns
    ]
    return forecasts.select("*", *fallbacks)


def require_unique_forecasts(forecasts: DataFrame) -> None:
    """Raise on duplicate forecasts per model, series and week, which would duplicate orders."""
    keys = [column for column in ESTIMATES.key if column in forecasts.columns]
    require_unique_keys(forecasts, keys, "the forecast")


def with_economics(forecasts: DataFrame, products: DataFrame) -> DataFrame:
    """Add each product's name, price, costs and margin before the quantile columns."""
    quantile_cols = [
        column for column in forecasts.columns if column.startswith("demand_p")
    ]
    enriched = look_up(forecasts, products, ["product_id"], "product_name", *PRICES)
    other_cols = [column for column in enriched.columns if column not in quantile_cols]
    return enriched.select(
        *other_cols, newsvendor.unit_margin().alias("unit_margin"), *quantile_cols
    )


def with_service_level(df: DataFrame) -> DataFrame:
    """Add the underage cost, overage cost and the bounded rule's ``critical_ratio``."""
    return df.withColumns(
        {
            "underage_cost": newsvendor.underage_cost(),
            "overage_cost": newsvendor.overage_cost(),
            "critical_ratio": newsvendor.bounded_critical_ratio(),
        }
    )


def with_target_demand(priced_forecasts: DataFrame) -> DataFrame:
    """Add the service level and ``target_demand`` to forecasts with sorted quantiles."""
    target = newsvendor.bounded_target_stock(col("critical_ratio"))
    return with_service_level(priced_forecasts).withColumn("target_demand", target)


def with_order_qty(targets: DataFrame) -> DataFrame:
    """Add the ``order_qty`` needed to bring ``stock`` up to ``target_demand``."""
    quantity = newsvendor.order_quantity(col("target_demand"), col("stock"))
    return targets.withColumn("order_qty", quantity)


def build_bounded_plan(priced_forecasts: DataFrame, stock: DataFrame) -> DataFrame:
    """Build one bounded-rule order per forecast row, given prices, costs and sorted quantiles."""
    return with_order_qty(
        with_target_demand(with_usable_stock(priced_forecasts, stock))
    )


def build_wide_plan(
    forecasts: DataFrame, products: DataFrame, stock: DataFrame
) -> DataFrame:
    """Build orders using the wide rule, without cleaning the inputs.

    Quantiles are not repaired, each stock record for a store-product pair gets its own order, and
    negative stock is treated as a backlog that increases the order.
    """
    priced_forecasts = look_up(
        fill_missing_quantile_columns(forecasts), products, ["product_id"], *PRICES
    )
    targets = (
        look_up_all(priced_forecasts, hint_shuffle_join(stock), SERIES_KEY, "stock")
        .withColumns(
            {
                "stock": zero_if_null("stock"),
                "critical_ratio": newsvendor.wide_critical_ratio(),
            }
        )
        .withColumn(
            "target_demand", newsvendor.wide_target_stock(col("critical_ratio"))
        )
    )
    return with_order_qty(targets).drop(*PRICES)


def order_outcomes(plan: DataFrame, sales: DataFrame, week: date | None) -> DataFrame:
    """Add each series' ``demand``, shortage, excess and costs for the seven days from ``week``.

    Orders are assumed to arrive at the start of the week. Shortage, excess and their costs are
    null where ``order_qty`` is null; a null underage or overage cost is treated as 0.
    """
    start_date = lit(week).cast("date")
    actuals = (
        sales.filter(col("sale_date").between(start_date, date_add(start_date, 6)))
        .groupBy(*SERIES_KEY)
        .agg(F.sum("units").alias("demand"))
    )
    demand = col("demand")
    supply = col("stock").cast("double") + col("order_qty")
    has_order = isnotnull("order_qty")
    return (
        look_up(plan, hint_shuffle_join(actuals), SERIES_KEY, "demand")
        .withColumn("demand", positive_part("demand"))
        .withColumn("units_short", when(has_order, positive_part(demand - supply)))
        .withColumn("units_over", when(has_order, positive_part(supply - demand)))
        .withColumn("stockout_cost", col("units_short") * zero_if_null("underage_cost"))
        .withColumn("overstock_cost", col("units_over") * zero_if_null("overage_cost"))
        .withColumn("total_cost", col("stockout_cost") + col("overstock_cost"))
    )


def product_economics(products: DataFrame) -> DataFrame:
    """Return each product's margins, underage and overage costs, and critical ratio per rule."""
    return with_service_level(products.withColumns(newsvendor.margin_columns())).select(
        "product_id",
        "unit_margin",
        "margin_pct",
        "underage_cost",
        "overage_cost",
        "critical_ratio",
        newsvendor.wide_critical_ratio().alias("critical_ratio_wide"),
    )


def stocking_cost_aggregates(target: Column) -> dict[str, Column]:
    """Return aggregates for the shortage, excess and costs of stocking ``target`` for each row."""
    units_short = positive_part(col("demand") - target)
    units_over = positive_part(target - col("demand"))
    stockout_cost = total(units_short * col("underage_cost"))
    overstock_cost = total(units_over * col("overage_cost"))
    return {
        "units_short": total(units_short),
        "units_over": total(units_over),
        "stockout_cost": stockout_cost,
        "overstock_cost": overstock_cost,
        "total_cost": stockout_cost + overstock_cost,
        "mean_cost": (stockout_cost + overstock_cost) / count("*"),
    }


def policy_costs(
    forecasts: DataFrame, products: DataFrame, by: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Compute the per-group cost of stocking to the bounded target of historical forecasts.

    ``forecasts`` must include the actual ``demand``; rows with a null quantile are excluded.
    ``extra_aggs`` are computed over the same rows.
    """
    return _aggregate_costs(
        _targets_for_complete_forecasts(forecasts, products), by, *extra_aggs
    )


def compare_policies(
    forecasts: DataFrame, products: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Compute :func:`policy_costs` per ``policy``: each newsvendor rule and each fixed quantile."""
    targets = {
        "bounded": col("target_demand"),
        "wide": positive_part(newsvendor.wide_target_stock(col("wide_ratio"))),
        **dict(zip(quantile_labels(QUANTILES), map(col, quantile_columns(QUANTILES)))),
    }
    df = _targets_for_complete_forecasts(forecasts, products).withColumn(
        "wide_ratio", newsvendor.wide_critical_ratio()
    )
    id_cols = [*by, "demand", "underage_cost", "overage_cost"]
    unpivoted = df.withColumns(targets).unpivot(
        id_cols, list(targets), "policy", "target_demand"
    )
    return _aggregate_costs(unpivoted, [*by, "policy"])


def compare_rules(plan: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compare a bounded plan's orders with wide-rule orders on the same inputs, per group."""
    wide_order_qty = newsvendor.order_quantity(col("wide_target"), col("stock"))
    comparison = (
        plan.withColumn("wide_ratio", newsvendor.wide_critical_ratio())
        .withColumn("wide_target", newsvendor.wide_target_stock(col("wide_ratio")))
        .withColumn("wide_qty", when(isnotnull("order_qty"), wide_order_qty))
    )
    return _summarise_orders(
        comparison,
        by,
        F.sum("order_qty").alias("bounded_units"),
        F.sum("wide_qty").alias("wide_units"),
        count_if(col("wide_qty") > col("order_qty")).alias("series_raised"),
        count_if(col("wide_qty") < col("order_qty")).alias("series_lowered"),
    )


def order_totals(
    plan: DataFrame, stores: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Aggregate order units and purchase cost by the ``by`` columns, city and product."""
    return _summarise_orders(
        with_city(plan, stores),
        [*by, "city", "product_id"],
        count_if(col("order_qty") > 0).alias("ordering_series"),
        F.sum("order_qty").alias("order_units"),
        (F.sum("order_qty") * F.max("unit_cost")).alias("purchase_cost"),
    )


def _targets_for_complete_forecasts(
    forecasts: DataFrame, products: DataFrame
) -> DataFrame:
    complete_forecasts = forecasts.filter(all_not_null(quantile_columns(QUANTILES)))
    return with_target_demand(
        with_economics(repair_quantiles(complete_forecasts), products)
    )


def _aggregate_costs(
    targets: DataFrame, by: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    cost_aggs = stocking_cost_aggregates(col("target_demand"))
    return targets.groupBy(*by).agg(
        count("*").alias("n"),
        *extra_aggs,
        *(agg.alias(name) for name, agg in cost_aggs.items()),
    )


def _summarise_orders(
    plan: DataFrame, by: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Compute the order count (``series``) and ``aggregates`` for each group that has orders."""
    summary = plan.groupBy(*by).agg(count("order_qty").alias("series"), *aggregates)
    return summary.filter(col("series") > 0)
