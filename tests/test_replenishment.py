"""Tests for the bounded and wide replenishment policies against hand-calculated results."""

from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from shelfcast.operators.joins import DuplicateKeyError
from shelfcast.operators.replenishment import (
    build_bounded_plan,
    repair_quantiles,
    build_wide_plan,
    with_economics,
)
from shelfcast.plans import orders
from shelfcast.sources.schema import MissingColumnsError
from tests.support import as_tuples
from tests.tables import write_source_tables

QUANTILES_SCHEMA = "demand_p10 double, demand_p50 double, demand_p90 double"
ESTIMATE = ("planner", date(2024, 4, 1), "S", "P", 10.0, 21.0, 40.0)
# Each case holds the inputs (price, unit cost, holding cost, stock), then the expected
# (critical ratio, target demand, order quantity) for the bounded and wide policies.
CASES = {
    "upper bound": ((2500.0, 800.0, 10.0, 5), (0.9, 40, 35), (0.99, 44.275, 40)),
    "upper segment": ((100.0, 25.0, 25.0, 5), (0.75, 32.875, 28), (0.75, 32.875, 28)),
    "lower segment": ((100.0, 70.0, 70.0, 5), (0.3, 15.5, 11), (0.3, 15.5, 11)),
    "sold at a loss": ((80.0, 100.0, 20.0, 5), (0.1, 10, 5), (0.01, 7.525, 3)),
    "both costs zero": ((100.0, 100.0, 0.0, 5), (0.5, 21, 16), (0.01, 7.525, 3)),
    "unknown product": ((None, None, None, 5), (0.5, 21, 16), (0.01, 7.525, 3)),
    "negative stock": ((100.0, 25.0, 25.0, -4), (0.75, 32.875, 33), (0.75, 32.875, 37)),
    "unknown stock": (
        (100.0, 25.0, 25.0, None),
        (0.75, 32.875, 33),
        (0.75, 32.875, 33),
    ),
    "overstocked": ((100.0, 25.0, 25.0, 50), (0.75, 32.875, 0), (0.75, 32.875, 0)),
}


def test_bounded_and_wide_plans_match_expected_orders(spark):
    cases = spark.createDataFrame(
        [
            (1, "S", name, *inputs, 10.0, 21.0, 40.0)
            for name, (inputs, _, _) in CASES.items()
        ],
        "line_no bigint, store_id string, product_id string, price double, unit_cost double, "
        f"holding_cost double, stock bigint, {QUANTILES_SCHEMA}",
    ).withColumn("product_name", col("product_id"))
    forecast = cases.select(
        "store_id", "product_id", "demand_p10", "demand_p50", "demand_p90"
    )
    priced_forecast = with_economics(forecast, cases)
    plans = (
        build_bounded_plan(priced_forecast, cases),
        build_wide_plan(forecast, cases, cases),
    )
    for policy_index, plan in enumerate(plans, start=1):
        actual = as_tuples(
            plan, "product_id", "critical_ratio", "target_demand", "order_qty"
        )
        assert {name: tuple(order) for name, *order in actual} == {
            name: pytest.approx(case[policy_index]) for name, case in CASES.items()
        }


def test_repair_quantiles_clips_negatives_sorts_and_is_idempotent(spark):
    crossed = spark.createDataFrame(
        [(30.0, 10.0, 20.0), (None, 5.0, -1.0)], QUANTILES_SCHEMA
    )
    repaired = repair_quantiles(crossed)
    assert as_tuples(repaired) == [(0.0, 5.0, None), (10.0, 20.0, 30.0)]
    assert as_tuples(repair_quantiles(repaired)) == as_tuples(repaired)


def test_order_quantity_never_increases_with_stock(spark, tmp_path):
    levels = range(-3, 30)
    data_dir = write_source_tables(
        tmp_path,
        planner_estimates=[
            (*ESTIMATE[:2], f"{100 + level}", *ESTIMATE[3:]) for level in levels
        ],
        stock_snapshot=[(level, f"{100 + level}", "P", level) for level in levels],
    )
    for job in (orders.order_plan, orders.order_plan_extrapolated):
        quantities = [
            units for _, units in as_tuples(job(spark, data_dir), "stock", "order_qty")
        ]
        assert quantities == sorted(quantities, reverse=True)
        assert quantities[0] >= 4 and quantities[-1] == 0


def test_order_plan_rejects_duplicate_forecast_keys(spark, tmp_path):
    with pytest.raises(DuplicateKeyError, match="forecast"):
        orders.order_plan(
            spark, write_source_tables(tmp_path, planner_estimates=[ESTIMATE] * 2)
        )


def test_wide_plan_requires_only_the_median_quantile(spark, tmp_path):
    data_dir = write_source_tables(tmp_path, planner_estimates=[ESTIMATE])
    path = tmp_path / "planner_estimates.parquet" / "part-0.parquet"
    estimates = pq.read_table(path)
    pq.write_table(estimates.drop_columns(["demand_p10", "demand_p90"]), path)
    assert as_tuples(
        orders.order_plan_extrapolated(spark, data_dir), "target_demand"
    ) == [(21.0,)]
    pq.write_table(estimates.drop_columns("demand_p50"), path)
    with pytest.raises(MissingColumnsError, match="demand_p50"):
        orders.order_plan_extrapolated(spark, data_dir)
