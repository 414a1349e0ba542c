"""Tests that run jobs on a small synthetic dataset with hand-calculated expected results."""

from datetime import date, datetime, timedelta

import pytest

from shelfcast.plans import backtests, exploration, orders, quality, stock
from tests.support import as_tuples
from tests.tables import write_source_tables

WEEKS = [date(2024, 1, 1) + timedelta(weeks=week) for week in range(5)]
NIGHT_TIMESTAMP = datetime(2024, 3, 1, 23)


@pytest.fixture(scope="module")
def shop(tmp_path_factory) -> str:
    valid_rows = [
        (week, "S1", "P1", units) for week, units in zip(WEEKS, [1, 10, 12, 40, 14])
    ]
    invalid_rows = [
        (None, "S2", "P2", -1),
        (None, "S2", "P2", -1),
        (WEEKS[0], None, "P9", float("nan")),
    ]
    return write_source_tables(
        tmp_path_factory.mktemp("shop"),
        daily_sales=[(*row, NIGHT_TIMESTAMP) for row in valid_rows + invalid_rows],
        product_catalog=[
            ("P1", "bread", None, 2, 5, 1),
            ("P2", "Milk", None, 6, 5, -1),
            ("P3", None, None, 1, None, 3),
        ],
        store_master=[("S1", "Lima", 10), ("S2", None, None)],
        stock_snapshot=[
            (7, "S1", "P1", 9),
            (2, "S1", "P1", 4),
            (5, "S1", "P2", 9),
            (3, "S2", "P2", None),
            (4, "S2", "P2", -5),
        ],
        planner_estimates=[
            ("low", WEEKS[4], "S1", "P1", 6, 2, 10),
            ("high", WEEKS[4], "S1", "P1", 10, 15, 23),
            ("high", WEEKS[4], "S2", "P1", 3, None, 1),
        ],
    )


def test_stock_deduplication_keeps_first_line_even_if_stock_is_null(spark, shop):
    assert as_tuples(stock.stock_first_per_pair(spark, shop)) == [
        (2, "S1", "P1", 4, 4),
        (3, "S2", "P2", None, 0),
        (5, "S1", "P2", 9, 9),
    ]


def test_catalog_extremes_list_tied_names_in_code_point_order(spark, shop):
    assert as_tuples(exploration.catalog_extremes(spark, shop)) == [
        ("holding_cost", "max", 3, ""),
        ("holding_cost", "min", -1, "Milk"),
        ("price", "max", 5, "Milk, bread"),
        ("price", "min", 5, "Milk, bread"),
        ("unit_cost", "max", 6, "Milk"),
        ("unit_cost", "min", 1, ""),
    ]


def test_stock_extremes_break_ties_by_lowest_line_number(spark, shop):
    actual = as_tuples(stock.store_stock_extremes(spark, shop))
    assert actual == [("S1", "Milk", 9, "bread", 4), ("S2", "Milk", -5, "Milk", -5)]


def test_stock_totals_include_duplicate_keys_and_negative_values(spark, shop):
    actual = as_tuples(stock.top_stocked_products(spark, shop))
    assert actual == [(1, "bread", 13, 8.5), (2, "Milk", 4, 8.5)]


def test_weekly_sales_fences_follow_tukey_iqr_rule(spark, shop):
    fences = exploration.weekly_sales_fences(spark, shop)
    assert as_tuples(fences) == [("Lima", "bread", 5, 10, 14, 4, 20, 1, 1)]
    bands = exploration.weekly_sales_bands(spark, shop)
    expected = [(week, units, 4, 20) for week, units in zip(WEEKS, [1, 10, 12, 40, 14])]
    assert as_tuples(bands, "week", "units", "lower_fence", "upper_fence") == expected


def test_quality_counters(spark, shop):
    assert dict(
        quality.source_quality_report(spark, shop).filter("row_count > 0").collect()
    ) == {
        "null_sale_dates": 2,
        "negative_units": 2,
        "negative_stock": 1,
        "negative_holding_costs": 1,
        "duplicate_stock_pairs": 2,
    }


def test_integrity_counters(spark, shop):
    assert dict(quality.sales_integrity_report(spark, shop).collect()) == {
        "null_sale_date": 2,
        "null_store_id": 1,
        "null_product_id": 0,
        "null_units": 1,
        "duplicate_rows": 1,
        "sales_rows": 8,
        "distinct_stores": 2,
        "distinct_products": 3,
        "price_below_cost": 1,
    }


def test_incomplete_forecasts_do_not_count_as_quantile_crossings(spark, shop):
    actual = as_tuples(backtests.quantile_crossing_rate(spark, shop).drop("week"))
    assert actual == [("high", 2, 1, 0, 0), ("low", 1, 1, 1, 1)]


def test_stocking_policy_costs_for_weekly_demand_of_14(spark, shop):
    """Unit underage cost is 3 and overage cost is 1, so bounded and wide both target p75."""
    rows = orders.stocking_policy_costs(spark, shop).collect()
    costs = {(row.model, row.policy): row.total_cost for row in rows}
    expected_by_policy = {"p10": (36, 12), "p50": (24, 1), "p90": (12, 9)}
    for policy, expected in {
        **expected_by_policy,
        "bounded": (16.5, 6),
        "wide": (16.5, 6),
    }.items():
        assert (costs["low", policy], costs["high", policy]) == pytest.approx(expected)


def test_order_outcomes_are_evaluated_against_same_week_sales(spark, shop):
    assert as_tuples(
        orders.order_outcome_review(spark, shop).drop("week", "product_id")
    ) == [
        ("high", "S1", 4, 16, 14, 0, 6, 0, 6, 6),
        ("high", "S2", 0, None, 0, None, None, None, None, None),
        ("low", "S1", 4, 5, 14, 5, 0, 15, 0, 15),
    ]
