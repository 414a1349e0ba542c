"""Tests for distributed row numbering, exact quantiles and approximate aggregation accuracy."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import asc, desc

from shelfcast.operators.ranking import exact_quantiles, with_row_number
from shelfcast.operators.sales import approx_weekly_cardinalities
from shelfcast.plans import exploration
from shelfcast.plans.common_sql import WITH_PANEL
from tests.support import as_pandas, as_tuples, run_sql, session_settings

parametrize_data_dirs = pytest.mark.parametrize(
    "folder", ["medium_dir", "awkward_dir", "empty_dir"]
)


@pytest.fixture
def scattered(spark):
    """Yield three skewed groups, with AQE coalescing disabled to keep all eight partitions."""
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield spark.range(5000).selectExpr(
            "id", "least(id % 10, 2) g", "hash(id) % 700 / 4 x"
        )


def test_row_numbers_are_consecutive_across_partitions(scattered):
    numbered_pdf = as_pandas(
        with_row_number(scattered, [desc("x"), asc("id")], "place")
    )
    sorted_pdf = numbered_pdf.sort_values(["x", "id"], ascending=[False, True])
    assert sorted_pdf.place.tolist() == list(range(1, 5001))


def test_exact_quantiles_match_pandas_across_partitions(scattered):
    quantiles = {"low": 0.0, "odd": 0.137, "median": 0.5, "high": 1.0}
    actual = as_pandas(exact_quantiles(scattered, ["g"], "x", quantiles).orderBy("g"))
    expected = (
        as_pandas(scattered).groupby("g").x.quantile(list(quantiles.values())).unstack()
    )
    np.testing.assert_allclose(actual[list(quantiles)], expected)


def assert_near_rank(estimate, values, quantile):
    sorted_values = np.sort(values)
    count = len(values)
    min_rank = max(1, math.floor((quantile - 0.01) * count))
    max_rank = min(count, math.ceil((quantile + 0.01) * count) + 1)
    assert sorted_values[min_rank - 1] <= estimate <= sorted_values[max_rank - 1]


def query_values_by_key(data_dir, query):
    result_pdf = run_sql(data_dir, f"{WITH_PANEL} {query} GROUP BY ALL").to_pandas()
    return dict(result_pdf.itertuples(index=False))


@parametrize_data_dirs
def test_demand_fences_have_approx_quartiles_and_exact_outlier_counts(
    spark, request, folder
):
    data_dir = request.getfixturevalue(folder)
    demand_by_product = query_values_by_key(
        data_dir, "SELECT product_id, list(demand) FROM panel"
    )
    report = exploration.approx_demand_fences(spark, data_dir).collect()
    assert sorted(row.product_id for row in report) == sorted(demand_by_product)
    for row in report:
        values = demand_by_product[row.product_id]
        margin = 1.5 * (row.q3 - row.q1)
        assert_near_rank(row.q1, values, 0.25)
        assert_near_rank(row.q3, values, 0.75)
        assert (row.lower_fence, row.upper_fence) == (
            max(0, row.q1 - margin),
            row.q3 + margin,
        )
        outlier_counts = (sum(values < row.lower_fence), sum(values > row.upper_fence))
        assert (row.n, row.low_rows, row.high_rows) == (len(values), *outlier_counts)


@parametrize_data_dirs
def test_units_summary_has_exact_moments_and_approx_quartiles(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    units_by_city = query_values_by_key(
        data_dir,
        "SELECT city, list(units) FROM sales JOIN stores USING (store_id) "
        "WHERE city IS NOT NULL AND units IS NOT NULL",
    )
    summary = exploration.approx_units_summary(spark, data_dir).collect()
    assert sorted(row.city for row in summary) == sorted(units_by_city)
    for row in summary:
        values = units_by_city[row.city]
        assert (row.n, row.units_min, row.units_max) == (
            len(values),
            values.min(),
            values.max(),
        )
        assert (row.units_mean, row.units_std) == pytest.approx(
            (values.mean(), values.std(ddof=1))
        )
        for column, quantile in (
            ("units_q1", 0.25),
            ("units_median", 0.5),
            ("units_q3", 0.75),
        ):
            assert_near_rank(row[column], values, quantile)


@parametrize_data_dirs
def test_small_cardinalities_are_exact(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    expected = run_sql(
        data_dir,
        f"""{WITH_PANEL}
        SELECT week, count(*), count(DISTINCT store_id), count(DISTINCT product_id),
               count(DISTINCT [store_id, product_id])
        FROM sales WHERE week NOTNULL AND store_id NOTNULL AND product_id NOTNULL
        GROUP BY week ORDER BY week""",
    )
    actual = as_tuples(exploration.approx_weekly_cardinalities(spark, data_dir))
    assert actual == [tuple(row.values()) for row in expected.to_pylist()]


def test_large_cardinalities_are_within_tolerance_and_ignore_duplicates(spark):
    sales = spark.range(300_000).selectExpr(
        "DATE '2024-01-01' AS sale_date",
        "string(id div 3) AS store_id",
        "string(id % 50) AS product_id",
        "1D AS units",
    )
    estimates = approx_weekly_cardinalities(sales).first()[2:]
    assert estimates == pytest.approx((100_000, 50, 300_000), rel=0.05)
    assert (
        approx_weekly_cardinalities(sales.union(sales).repartition(3)).first()[2:]
        == estimates
    )
