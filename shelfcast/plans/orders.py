"""Jobs that build order plans from supplied or baseline forecasts and evaluate their costs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.functions.quantiles import quantile_columns
from shelfcast.operators import replenishment
from shelfcast.operators.baselines import recent_quantiles
from shelfcast.operators.evaluation import with_actual_demand
from shelfcast.plans.panels import read_histories
from shelfcast.session import resolve_output_folder
from shelfcast.settings import HISTORY, QUANTILES, SERIES_KEY, DateRange
from shelfcast.sources.schema import (
    ESTIMATES,
    PRODUCTS,
    SALES,
    STOCK,
    STORES,
    conform_to_schema,
)
from shelfcast.sources.sinks import write_csv
from shelfcast.sources.tables import read_table, read_tables, table_path

ORDER_COLUMNS = ("stock", "critical_ratio", "target_demand", "order_qty")
_OUTCOMES = (
    "units_short",
    "units_over",
    "stockout_cost",
    "overstock_cost",
    "total_cost",
)


def order_plan(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write orders for the latest supplied forecasts using the bounded newsvendor policy."""
    estimates, products, stock = read_tables(
        spark, data_dir, ESTIMATES, PRODUCTS, STOCK
    )
    replenishment.require_unique_forecasts(estimates)
    plan = replenishment.build_bounded_plan(
        prepare_latest_forecast(estimates, products), stock
    )
    return write_csv(plan, f"{resolve_output_folder(spark, output_dir)}/order_plan")


def order_plan_extrapolated(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write orders for the latest supplied forecasts using the wide (extrapolating) policy.

    P50 is the only required quantile column.
    """
    raw_estimates = spark.read.parquet(table_path(data_dir, ESTIMATES))
    estimates = conform_to_schema(
        replenishment.fill_missing_quantile_columns(raw_estimates), ESTIMATES
    )
    products, stock = read_tables(spark, data_dir, PRODUCTS, STOCK)
    plan = replenishment.build_wide_plan(
        replenishment.filter_latest_week(estimates), products, stock
    )
    orders = plan.select("model", *SERIES_KEY, *ORDER_COLUMNS)
    return write_csv(
        orders, f"{resolve_output_folder(spark, output_dir)}/order_plan_extrapolated"
    )


def recent_quantile_order_plan(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    history: DateRange = HISTORY,
) -> DataFrame:
    """Write next week's orders from each series' recent demand quantiles, without training."""
    products, stock = read_tables(spark, data_dir, PRODUCTS, STOCK)
    histories = read_histories(spark, data_dir, history)
    forecast = recent_quantiles(histories, histories.upcoming)
    plan = replenishment.build_bounded_plan(
        replenishment.with_economics(forecast, products), stock
    )
    orders = plan.select(
        "week", *SERIES_KEY, *quantile_columns(QUANTILES), *ORDER_COLUMNS
    )
    return write_csv(
        orders, f"{resolve_output_folder(spark, output_dir)}/recent_quantile_order_plan"
    )


def product_economics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's margin, underage and overage costs, and critical ratio per policy."""
    return replenishment.product_economics(read_table(spark, data_dir, PRODUCTS))


def quantile_crossing_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clip negative demand forecasts to zero and sort the quantiles to fix quantile crossing."""
    return replenishment.repair_quantiles(read_table(spark, data_dir, ESTIMATES))


def policy_cost_report(
    spark: SparkSession, data_dir: str, history: DateRange = HISTORY
) -> DataFrame:
    """Backtest stockout and overstock costs of supplied forecasts, assuming stock at the target."""
    estimates, products = read_tables(spark, data_dir, ESTIMATES, PRODUCTS)
    estimates_with_actuals = with_actual_demand(
        estimates, read_histories(spark, data_dir, history)
    )
    return replenishment.policy_costs(
        estimates_with_actuals, products, ["model", "week"]
    )


def stocking_policy_costs(
    spark: SparkSession, data_dir: str, history: DateRange = HISTORY
) -> DataFrame:
    """Compare historical costs of the newsvendor policies against stocking at P10, P50 or P90."""
    estimates, products = read_tables(spark, data_dir, ESTIMATES, PRODUCTS)
    estimates_with_actuals = with_actual_demand(
        estimates, read_histories(spark, data_dir, history)
    )
    return replenishment.compare_policies(estimates_with_actuals, products, ["model"])


def order_policy_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare order quantities under the bounded and wide policies per model and product."""
    estimates, products, stock = read_tables(
        spark, data_dir, ESTIMATES, PRODUCTS, STOCK
    )
    plan = replenishment.build_bounded_plan(
        prepare_latest_forecast(estimates, products), stock
    )
    return replenishment.compare_rules(plan, ["model", "product_id"])


def order_totals_by_city_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate store orders into total units and purchase cost per model, city and product."""
    specs = (ESTIMATES, PRODUCTS, STOCK, STORES)
    estimates, products, stock, stores = read_tables(spark, data_dir, *specs)
    plan = replenishment.build_bounded_plan(
        prepare_latest_forecast(estimates, products), stock
    )
    return replenishment.order_totals(plan, stores, ["model"])


def order_outcome_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each order's shortage or overstock once actual sales for its week are available."""
    specs = (ESTIMATES, PRODUCTS, STOCK, SALES)
    estimates, products, stock, sales = read_tables(spark, data_dir, *specs)
    plan = replenishment.build_bounded_plan(
        prepare_latest_forecast(estimates, products), stock
    )
    outcomes = replenishment.order_outcomes(
        plan, sales, estimates.agg(F.max("week")).first()[0]
    )
    return outcomes.select(
        "model", "week", *SERIES_KEY, "stock", "order_qty", "demand", *_OUTCOMES
    )


def prepare_latest_forecast(estimates: DataFrame, products: DataFrame) -> DataFrame:
    """Return the latest week's supplied forecasts with repaired quantiles and product economics."""
    latest = replenishment.filter_latest_week(estimates).select(*ESTIMATES.columns)
    return replenishment.with_economics(
        replenishment.repair_quantiles(latest), products
    )
