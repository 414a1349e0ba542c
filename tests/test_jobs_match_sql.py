"""Tests comparing jobs that have an exact SQL equivalent with DuckDB reference queries."""

import pytest
from shelfcast.plans import (
    exploration,
    exploration_sql,
    quality,
    stock,
)
from tests.support import assert_same_rows, run_sql

UNSCALABLE_OPERATORS = ("CartesianProduct", "BroadcastNestedLoopJoin", "EvalPython")


def test_weekly_sales_bands_filters_by_city_and_product(spark, steady_dir):
    bands_df = exploration.weekly_sales_bands(spark, steady_dir, "City 1", "Product 2")
    where_clause = "WHERE city = 'City 1' AND product_name = 'Product 2'"
    assert bands_df.count() == 14
    assert_same_rows(
        bands_df, run_sql(steady_dir, exploration_sql.WEEKLY_SALES_BANDS + where_clause)
    )
