"""Tests for physical plan structure and skew handling when one key has a third of all rows."""

import re
from threading import Lock

import pytest
from pyspark.sql.functions import avg, spark_partition_id
from shelfcast.operators.joins import (
    build_assortment_grid,
    look_up,
    look_up_all,
    with_group_aggregates,
)
from shelfcast.operators.sales import star_join
from shelfcast.plans import backtests, exploration, quality, updates
from shelfcast.session import materialize
from shelfcast.settings import SERIES_KEY
from shelfcast.sources import sinks
from shelfcast.sources.deliveries import load_files
from shelfcast.sources.keyed_table import KeyedTable
from shelfcast.sources.schema import DELIVERIES, SALES, Sources
from shelfcast.sources.sinks import write_csv
from shelfcast.sources.tables import read_sources
from tests.support import assert_same_rows, physical_plan, session_settings
from tests.tables import CSV_HEADERS, SALES_FILE


def max_partition_fraction(df) -> float:
    """Return the fraction of rows in the largest partition.

    The DataFrame is materialized first to prevent column pruning.
    """
    partition_counts_df = materialize(df).groupBy(spark_partition_id()).count()
    sizes = [row["count"] for row in partition_counts_df.collect()]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize(
    "job", [backtests.best_baseline_per_series, exploration.series_outlier_weeks]
)
def test_series_jobs_shuffle_once_after_pruning_and_partial_aggregation(
    spark, small_dir, job
):
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = physical_plan(job(spark, small_dir))
    assert plan.count("Exchange") == 1 and "Window" not in plan
    assert "partial_sum" in plan.split("Exchange")[1]
    assert "GreaterThanOrEqual(sale_date,2024-01-01)" in plan.split("PushedFilters")[1]
    assert "received_at" not in plan


def get_final_plan(df) -> str:
    df.collect()
    return physical_plan(df).split("== Initial Plan ==")[0]


def test_feature_upsert_does_not_shuffle_weekly_rows(spark, steady_dir, monkeypatch):
    plans, original_merge = [], KeyedTable.merge

    def capture_plan(table, load, df):
        if "lag_1" in df.columns:
            plans.append(physical_plan(df))
        original_merge(table, load, df)

    monkeypatch.setattr(KeyedTable, "merge", capture_plan)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        updates.weekly_feature_upsert(spark, steady_dir)
    assert len(plans) == 2
    for plan in plans:
        post_explode_plan = plan.split("Generate")[0]
        assert "Exchange" not in post_explode_plan and "Union" not in post_explode_plan


def test_integrity_report_scans_sales_once(spark, small_dir):
    plan = get_final_plan(quality.sales_integrity_report(spark, small_dir))
    assert len(re.findall(r"FileScan parquet \[[^\]]*units", plan)) == 1


def test_exploratory_analysis_scans_sales_once(spark, small_dir, monkeypatch):
    plans = []
    original_write_parquet = sinks.write_parquet
    stdout_lock = Lock()

    def capture_plan(df, *args):
        with stdout_lock:
            plans.append(physical_plan(df))
        return original_write_parquet(df, *args)

    for module in (sinks, exploration):
        monkeypatch.setattr(module, "write_parquet", capture_plan)
    exploration.exploratory_analysis_run(spark, small_dir)
    assert len(re.findall(r"FileScan parquet \[[^\]]*sale_date", "".join(plans))) == 1


@pytest.mark.parametrize("tables", ["awkward_dir", "empty_dir"])
def test_reports_from_shared_aggregates_match_standalone_jobs(
    spark, tables, request, tmp_path
):
    source_dir = request.getfixturevalue(tables)
    exploration.exploratory_analysis_run(spark, source_dir, str(tmp_path))
    for job in (
        exploration.source_column_profile,
        exploration.sales_date_coverage,
        exploration.sales_by_city_product,
        exploration.weekly_sales_fences,
    ):
        assert_same_rows(
            spark.read.parquet(str(tmp_path / job.__name__)), job(spark, source_dir)
        )


def test_csv_output_is_splittable_unless_values_are_multiline(spark, tmp_path):
    df = spark.range(5000, numPartitions=1).selectExpr("string(id) AS name")
    multiline_df = df.selectExpr("concat(name, chr(10), name) AS name")
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "4k"}):
        assert max_partition_fraction(write_csv(df, str(tmp_path / "plain"))) < 0.5
        assert_same_rows(
            write_csv(multiline_df, str(tmp_path / "broken")), multiline_df
        )


def test_assortment_grid_is_evenly_partitioned(spark):
    stores_df = spark.range(400, numPartitions=1).toDF("store_id")
    grid_df = build_assortment_grid(stores_df, spark.range(30).toDF("product_id"))
    assert grid_df.count() == grid_df.distinct().count() == 400 * 30
    assert max_partition_fraction(grid_df) < 0.2


def test_single_large_file_is_parsed_in_parallel(spark):
    content = CSV_HEADERS[SALES_FILE] + "\n2024-01-01,S,P,1" * 200_000
    deliveries_df = spark.createDataFrame(
        [(1, SALES_FILE, content)], DELIVERIES.columns
    )
    assert max_partition_fraction(load_files(deliveries_df, SALES)) < 0.25


@pytest.fixture
def hot_rows(spark):
    """Yield a skewed DataFrame in which one store-product pair has a third of the rows.

    Broadcast joins are disabled and AQE size thresholds lowered to simulate large tables.
    """
    large_table_settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "500k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "500k",
        "spark.sql.shuffle.partitions": "64",
    }
    with session_settings(spark, large_table_settings):
        yield spark.range(600_000, numPartitions=16).selectExpr(
            "DATE '2024-01-01' AS sale_date",
            "concat('S', if(id % 3 = 0, 0, id % 2003)) AS store_id",
            "concat('P', if(id % 3 = 0, 0, id % 701)) AS product_id",
            "double(hash(id)) AS units",
        )


def test_star_join_splits_skewed_sales_partition(spark, hot_rows, steady_dir):
    sources = read_sources(spark, steady_dir)
    joined_df = star_join(
        Sources(hot_rows, sources.stock, sources.products, sources.stores)
    )
    assert "Broadcast" not in physical_plan(joined_df)
    assert max_partition_fraction(joined_df) < 0.1
    with session_settings(spark, {"spark.sql.adaptive.skewJoin.enabled": "false"}):
        assert max_partition_fraction(joined_df.select("*")) > 1 / 3


def test_with_group_aggregates_splits_skewed_group(hot_rows):
    mean = avg("units").alias("mean")
    baseline_df = look_up(
        hot_rows, hot_rows.groupBy("product_id").agg(mean), ["product_id"], "mean"
    )
    balanced_df = with_group_aggregates(hot_rows, ["product_id"], mean)
    assert (
        max_partition_fraction(balanced_df)
        < 0.1
        < 1 / 3
        < max_partition_fraction(baseline_df)
    )
    assert_same_rows(balanced_df, baseline_df)


def test_look_up_all_splits_skewed_key_in_lookup_table(hot_rows):
    keys_df = hot_rows.selectExpr(
        "if(store_id = 'S5', NULL, store_id) store_id", "product_id"
    )
    lookup_args = (materialize(keys_df.distinct()), hot_rows, SERIES_KEY, "units")
    baseline_df = look_up(*lookup_args)
    balanced_df = look_up_all(*lookup_args)
    assert (
        max_partition_fraction(balanced_df)
        < 0.1
        < 1 / 3
        < max_partition_fraction(baseline_df)
    )
    assert_same_rows(balanced_df, baseline_df)
