"""Tests for the CLI, auxiliary job reports and Spark session helpers."""

from datetime import date
from unittest.mock import Mock

import pandas as pd
import pytest
from shelfcast.cli import main
from shelfcast.operators.joins import DuplicateKeyError
from shelfcast.plans import deliveries, exploration_sql, quality, stock_sql
from shelfcast.session import (
    apply_session_defaults,
    run_concurrently,
    get_shared_folder,
)
from shelfcast.settings import BoostingSettings, DateRange, FeatureSet, RunSettings
from tests.support import assert_same_rows, read_csv_output, run_sql
from tests.tables import (
    PRODUCTS_FILE,
    SALES_FILE,
    STORES_FILE,
    generate_stationary_sales_tables,
    write_csv_folder,
)

FAST_TRAINING_ARGS = ["--rounds", "4", "--depth", "2", "--learning-rate", "0.25"]


def test_plan_from_csv_then_infer_from_saved_models(spark, tmp_path):
    source_args = [
        "--sources",
        write_csv_folder(tmp_path, **generate_stationary_sales_tables(4, 3)),
    ]
    plan_dir = tmp_path / "first"
    infer_dir = tmp_path / "later"
    main(
        [
            "plan",
            *source_args,
            "--output",
            str(plan_dir),
            "--end",
            "2024-03-24",
            "--folds",
            "1",
            *FAST_TRAINING_ARGS,
        ]
    )
    main(
        [
            "infer",
            *source_args,
            "--models",
            str(plan_dir / "models"),
            "--output",
            str(infer_dir),
        ]
    )
    for output_dir, week in ((plan_dir, "2024-03-25"), (infer_dir, "2024-04-01")):
        assert read_csv_output(output_dir / "order_plan").week.tolist() == [week] * 12


def test_grid_models_do_not_require_store_file(spark, tmp_path):
    source_dir = write_csv_folder(tmp_path, **generate_stationary_sales_tables(4, 3))
    (tmp_path / STORES_FILE).unlink()
    path_args = ["--sources", source_dir, "--models", str(tmp_path / "models")]
    main(["train-grid", *path_args, *FAST_TRAINING_ARGS])
    main(["infer", *path_args, "--output", str(tmp_path / "out")])
    assert (
        read_csv_output(tmp_path / "out" / "order_plan").week_label.tolist()
        == ["2024-W15"] * 12
    )


def test_catch_up_respects_history_date_range(spark, tmp_path, steady_dir):
    path_args = ["--sources", steady_dir, "--output", str(tmp_path)]
    main(["catch-up", "baselines", *path_args, "--end", "2024-01-14"])
    stored_pdf = pd.read_parquet(tmp_path / "baselines" / "_version=0")
    assert set(stored_pdf.week) == {date(2024, 1, 15)} and stored_pdf.mean_4.equals(
        stored_pdf.mean_2
    )


def test_explore_writes_every_report(spark, tmp_path, awkward_dir):
    main(["explore", "--sources", awkward_dir, "--output", str(tmp_path)])
    queries = {**vars(exploration_sql), **vars(stock_sql)}
    assert len(list(tmp_path.iterdir())) == 14
    for report in tmp_path.iterdir():
        expected = run_sql(awkward_dir, queries[report.name.upper()])
        assert_same_rows(spark.read.parquet(str(report)), expected)


def test_rejected_deliveries_are_reported_with_reasons(spark, tmp_path, awkward_dir):
    deliveries.csv_to_panel_run(spark, awkward_dir, str(tmp_path))
    reasons_pdf = (
        read_csv_output(tmp_path / "rejected").fillna("").set_index("delivery_id")
    )
    assert set(reasons_pdf.index) == {4, 5, 6, 7, 8, 9, 10, 12}
    assert tuple(reasons_pdf.loc[4]) == (
        SALES_FILE,
        "missing_columns",
        "fecha,id_producto",
    )
    assert tuple(reasons_pdf.loc[8]) == (PRODUCTS_FILE, "repeated_ids", "X")
    assert tuple(reasons_pdf.loc[10]) == (STORES_FILE, "missing_file", "")


def test_strict_load_writes_no_rows_from_failed_deliveries(
    spark, tmp_path, awkward_dir
):
    failed_df = deliveries.csv_strict_load(spark, awkward_dir, str(tmp_path)).where(
        "status <> 'ok'"
    )
    assert {row.delivery_id for row in failed_df.collect()} == {2, 5, 6, 12}
    for table in ("daily_sales", "stock_snapshot", "product_catalog"):
        stored_pdf = pd.read_parquet(tmp_path / f"{table}.parquet")
        assert set(stored_pdf.delivery_id) == {0, 1, 3, 4, 7, 8, 9, 10}


def test_strict_key_check_reports_table_with_duplicate_keys(
    spark, awkward_dir, steady_dir
):
    assert quality.join_key_violations(spark, steady_dir, strict=True).isEmpty()
    with pytest.raises(DuplicateKeyError, match="keys repeat in stock_snapshot$"):
        quality.join_key_violations(spark, awkward_dir, strict=True)


@pytest.mark.parametrize("setting", [None, "hdfs:///scratch"])
def test_shared_folder_requires_checkpoint_dir_on_cluster(setting):
    session = Mock()
    session.conf.get.return_value = setting
    session.sparkContext.master = "yarn"
    session.sparkContext.getCheckpointDir.return_value = None
    if setting is None:
        with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
            get_shared_folder(session)
    else:
        assert get_shared_folder(session) == setting
        session.sparkContext.setCheckpointDir.assert_called_once_with(setting)


@pytest.mark.parametrize("chosen", [None, "false"])
def test_user_session_forces_skew_join_optimization_unless_overridden(
    spark, steady_dir, chosen
):
    session = spark.newSession()
    config_key = "spark.sql.adaptive.forceOptimizeSkewedJoin"
    assert session.conf.get(config_key, None) is None
    if chosen:
        session.conf.set(config_key, chosen)
    quality.unmatched_keys_report(session, steady_dir)
    assert session.conf.get(config_key) == (chosen or "true")


@pytest.mark.parametrize("master", ["local[2]", "yarn"])
def test_rocksdb_state_store_is_enabled_only_on_cluster(master):
    session = Mock()
    session.conf.get.return_value, session.sparkContext.master = None, master
    apply_session_defaults(session)
    assert ("RocksDB" in str(session.conf.set.call_args_list)) == (master == "yarn")


def test_run_concurrently_preserves_order_and_propagates_errors(spark):
    assert run_concurrently(spark, spark.range(3).count, spark.range(1).count) == [3, 1]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, spark.range(3).count, lambda: 1 / 0)


@pytest.mark.parametrize(
    "build",
    [
        lambda: DateRange(date(2024, 2, 1), date(2024, 1, 1)),
        lambda: FeatureSet("own week", (0,), (2,)),
        lambda: FeatureSet("no windows", (1,), ()),
        lambda: BoostingSettings(depth=9),
        lambda: BoostingSettings(learning_rate=0),
        lambda: RunSettings(folds=0),
        lambda: RunSettings(features=FeatureSet("no first lag", (2,), (2,))),
    ],
)
def test_rejects_invalid_settings(build):
    with pytest.raises(ValueError):
        build()
