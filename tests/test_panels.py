"""Tests for panels and features, covering hand-computed values and data leakage checks."""

from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, concat, lit, weekofyear

from shelfcast.operators.features import (
    LeakageError,
    feature_columns,
    require_no_leakage,
    with_features,
)
from shelfcast.operators.histories import build_calendar_histories, build_grid_histories
from shelfcast.operators.joins import DuplicateKeyError
from shelfcast.operators.weekly import ATTRIBUTES, append_next_period, densify
from shelfcast.plans import panels
from shelfcast.settings import FOUR_LAGS, SIX_LAGS, DateRange, FeatureSet
from shelfcast.sources.schema import MissingColumnsError
from tests.support import as_pandas, as_tuples, assert_same_rows
from tests.tables import generate_stationary_sales_tables, write_source_tables

MONDAY = date(2024, 1, 1)
THREE_WEEKS = DateRange(MONDAY, date(2024, 1, 21))
SALES_SCHEMA = "sale_date date, store_id string, product_id string, units double"


@pytest.fixture
def sales(spark):
    rows = [
        (1, "S1", "P1", 3.0),
        (7, "S1", "P1", 4.0),
        (15, "S1", "P1", -2.0),
        (16, "S2", "P2", 5.0),
    ]
    return spark.createDataFrame(
        [(date(2024, 1, day), *rest) for day, *rest in rows], SALES_SCHEMA
    )


def build_histories(spark, **demand_by_store):
    rows = [
        (MONDAY + timedelta(weeks=week), store, "P", float(units))
        for store, demands in demand_by_store.items()
        for week, units in enumerate(demands)
    ]
    sales_df = spark.createDataFrame(rows, SALES_SCHEMA)
    return build_calendar_histories(sales_df, DateRange(MONDAY, max(rows)[0]))


def collect_features(histories, feature_set, slots=None) -> pd.DataFrame:
    features_df = with_features(histories, feature_set, slots).orderBy(
        "store_id", "week"
    )
    return as_pandas(features_df.select(*feature_columns(feature_set)))


def test_calendar_panel_clips_weekly_totals_at_zero_and_flags_imputed_weeks(sales):
    panel_df = build_calendar_histories(sales, THREE_WEEKS).unfold()
    assert as_tuples(panel_df, "store_id", "slot", "demand", "is_imputed") == [
        ("S1", 0, 7.0, 0),
        ("S1", 1, 0.0, 1),
        ("S1", 2, 0.0, 0),
        ("S2", 0, 0.0, 1),
        ("S2", 1, 0.0, 1),
        ("S2", 2, 5.0, 0),
    ]


def test_partial_weeks_include_only_days_in_range(sales):
    panel_df = build_calendar_histories(
        sales, DateRange(date(2024, 1, 3), date(2024, 1, 15))
    ).unfold()
    assert as_tuples(panel_df, "week", "net_units") == list(
        zip(THREE_WEEKS.weeks, [4.0, None, -2.0])
    )


def test_grid_panel_skips_weeks_without_sales_and_keeps_returns(sales):
    panel_df = build_grid_histories(sales).unfold()
    assert panel_df.count() == 8
    assert as_tuples(
        panel_df.where("demand <> 0"), "week_label", "store_id", "demand"
    ) == [
        ("2024-W01", "S1", 7.0),
        ("2024-W03", "S1", -2.0),
        ("2024-W03", "S2", 5.0),
    ]


def test_grid_panel_accepts_precomputed_week_labels(sales):
    label = concat(lit("2024-W0"), weekofyear("sale_date"))
    labelled_df = sales.withColumn("week_label", label).drop("sale_date")
    columns = ("week_label", "store_id", "product_id", "demand")
    actual, expected = (
        build_grid_histories(df).unfold() for df in (labelled_df, sales)
    )
    assert_same_rows(actual.select(*columns), expected.select(*columns))


def test_grid_panel_handles_hundreds_of_non_contiguous_weeks(spark):
    days = [
        date.min,
        *(MONDAY + timedelta(weeks=3 * step) for step in range(300)),
        date.max,
    ]
    rows = [(day, "S", "P", index - 5.0) for index, day in enumerate(days)]
    rows += [*rows, (None, "S", "P", 1.0)]
    grid = build_grid_histories(spark.createDataFrame(rows, SALES_SCHEMA))
    assert as_tuples(grid.unfold(), "slot", "demand") == [
        (i, 2 * i - 10) for i in range(302)
    ]
    assert as_tuples(grid.unfold(grid.upcoming), "week_label") == [("10000-W01",)]


@pytest.fixture
def enriched(spark):
    rows = [("S1", 1, 3.0, 10.0), ("S1", 3, -1.0, 12.0), ("S2", 2, 5.0, None)]
    weekly_df = spark.createDataFrame(
        [
            (store, "P", MONDAY + timedelta(weeks=week), *rest)
            for store, week, *rest in rows
        ],
        "store_id string, product_id string, week date, demand double, price double",
    )
    return weekly_df.withColumns(
        {name: lit("x") for name in ATTRIBUTES if name != "price"}
    )


def test_densify_fills_gaps_with_latest_attribute_value(enriched):
    dense_pdf = as_pandas(
        densify(enriched, THREE_WEEKS.extended(2)).orderBy("store_id", "week")
    )
    np.testing.assert_array_equal(
        dense_pdf.price, [10, 10, 10, 12, 12, 10, 10, np.nan, 10, 10]
    )
    assert dense_pdf.demand.tolist() == [0, 3, 0, -1, 0, 0, 0, 5, 0, 0]
    assert (
        dense_pdf.is_original.tolist()
        == dense_pdf.category.notna().tolist()
        == list(dense_pdf.demand != 0)
    )


def test_densify_rejects_duplicate_weeks(enriched):
    with pytest.raises(DuplicateKeyError):
        densify(enriched.union(enriched), THREE_WEEKS)


def test_append_next_period_uses_global_max_and_copies_latest_row_per_series(spark):
    panel_df = spark.createDataFrame(
        [
            ("A", "P", 1, 2.0, "old"),
            ("A", "P", 2, 3.0, "new"),
            ("B", "P", 5, 1.0, None),
        ],
        "store_id string, product_id string, period int, demand double, note string",
    )
    extended_df = append_next_period(panel_df, "period")
    assert as_tuples(extended_df.exceptAll(panel_df)) == [
        ("A", "P", 6, None, "new"),
        ("B", "P", 6, None, None),
    ]


@pytest.mark.parametrize("master", ["product_catalog", "store_master"])
@pytest.mark.parametrize("job", [panels.calendar_panel, panels.sparse_weekly_sales])
def test_job_fails_on_duplicate_master_table_key(spark, tmp_path, job, master):
    tables = generate_stationary_sales_tables(2, 2, 7)
    tables[master] *= 2
    with pytest.raises(DuplicateKeyError, match=master):
        job(spark, write_source_tables(tmp_path, **tables))


def test_rolling_features_match_hand_computed_values(spark):
    actual = collect_features(
        build_histories(spark, S=[0, 10, 0, 20, 30, 40]), FOUR_LAGS
    )
    expected = {
        "lag_1": [np.nan, 0, 10, 0, 20, 30],
        "mean_4": [np.nan, 0, 5, 3.3333, 7.5, 15],
        "std_4": [np.nan, np.nan, 7.0711, 5.7735, 9.5743, 12.9099],
        "zero_share_4": [0, 0.5, 0.3333, 0.5, 0.5, 0.25],
        "trend": [np.nan, 0, 0, 1.6667, 2.5, 10],
    }
    for name, values in expected.items():
        np.testing.assert_allclose(actual[name], values, atol=1e-4, err_msg=name)


def test_product_and_store_means_use_previous_week(spark):
    actual = collect_features(
        build_histories(spark, S1=[1, 2, 3], S2=[3, 4, 5]), FOUR_LAGS
    )
    np.testing.assert_array_equal(actual.product_prev_mean, [np.nan, 2, 3] * 2)
    np.testing.assert_array_equal(actual.store_prev_mean, actual.lag_1)


def test_long_histories_and_windows_match_pandas(spark):
    demand = pd.Series(np.random.default_rng(1).integers(0, 30, 120), dtype=float)
    actual = collect_features(
        build_histories(spark, S=demand), FeatureSet("yearly", (1, 52), (1, 52))
    )
    np.testing.assert_array_equal(actual.lag_52, demand.shift(52))
    assert actual.trend.isna().all()
    for window in (1, 52):
        for statistic in ("mean", "std", "min", "max"):
            expected = demand.shift().rolling(window, min_periods=1).agg(statistic)
            np.testing.assert_allclose(actual[f"{statistic}_{window}"], expected)


@settings(max_examples=4, deadline=None, derandomize=True)
@given(
    demands=st.lists(st.integers(0, 9), min_size=8, max_size=8), week=st.integers(1, 7)
)
def test_features_are_point_in_time_correct(spark, demands, week):
    reversed_demands = demands[::-1]
    full_histories = build_histories(spark, S1=demands, S2=reversed_demands)
    truncated_histories = build_histories(
        spark, S1=demands[:week], S2=reversed_demands[:week]
    )
    pd.testing.assert_frame_equal(
        collect_features(full_histories, SIX_LAGS, truncated_histories.upcoming),
        collect_features(truncated_histories, SIX_LAGS, truncated_histories.upcoming),
    )


def test_leakage_check_reports_each_violation(spark):
    valid_df = with_features(build_histories(spark, S=[1, 2, 3]), FOUR_LAGS)
    require_no_leakage(valid_df, FOUR_LAGS.lags)
    with pytest.raises(MissingColumnsError, match="lag_3"):
        require_no_leakage(valid_df.drop("lag_3"), FOUR_LAGS.lags)
    with pytest.raises(LeakageError, match="3 rows repeat"):
        require_no_leakage(valid_df.union(valid_df), FOUR_LAGS.lags)
    with pytest.raises(LeakageError, match="lag_1 .* in 3 rows"):
        require_no_leakage(valid_df.withColumn("lag_1", col("demand")), FOUR_LAGS.lags)
