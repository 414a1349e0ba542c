"""Tests for incremental loads, idempotent retries and crash recovery, using injected failures."""

import random
import shutil

import pytest
from pyspark.errors import StreamingQueryException

from shelfcast.operators import incremental
from shelfcast.plans import (
    deliveries_sql,
    features_sql,
    panels_sql,
    updates,
    updates_sql,
)
from shelfcast.settings import FOUR_LAGS, HISTORY
from shelfcast.sources import files
from shelfcast.sources.keyed_table import KeyedTable
from shelfcast.sources.schema import SALES
from shelfcast.sources.tables import read_table, stream_table
from shelfcast.streaming.deliveries import loaded_sales_table
from shelfcast.streaming.demand import weekly_demand_job
from tests.support import as_tuples, assert_same_rows, run_sql
from tests.tables import (
    build_edge_case_tables,
    generate_stationary_sales_tables,
    write_source_tables,
    write_rows,
)

STREAMS = [
    (
        updates.stream_weekly_demand,
        "daily_sales",
        "weekly_demand",
        updates_sql.WEEKLY_DEMAND,
    ),
    (
        updates.stream_sales_quality,
        "daily_sales",
        "counters",
        updates_sql.DAILY_SALES_QUALITY,
    ),
    (
        updates.stream_next_week_baselines,
        "daily_sales",
        "baselines",
        updates_sql.NEXT_WEEK_BASELINES,
    ),
    (
        updates.stream_estimate_accuracy,
        "daily_sales",
        "accuracy",
        updates_sql.ESTIMATE_ACCURACY,
    ),
    (updates.stream_order_plan, "stock_snapshot", "plan", updates_sql.CURRENT_ORDERS),
    (
        updates.stream_csv_sales_load,
        "csv_deliveries",
        "receipts",
        updates_sql.SALES_FILE_RECEIPTS,
    ),
]


class SimulatedCrash(Exception):
    pass


def inject_crash_at_commit_marker(patch, table_name: str, written: bool) -> None:
    """Crash a table's next load after writing its commit marker if `written`, otherwise before."""
    original_write_text = files.write_text

    def write_text_with_crash(spark, path, text):
        is_target = f"/{table_name}/" in path
        if written or not is_target:
            original_write_text(spark, path, text)
        if is_target:
            raise SimulatedCrash

    patch.setattr(files, "write_text", write_text_with_crash)


def test_keyed_table_upserts_and_deletes_match_dict_across_snapshots(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), "key int, value int", ["key"], snapshot_every=3
    )
    rng, versions = random.Random(1), [{}]
    for load_id in range(8):
        *upsert_keys, delete_key = rng.sample(range(6), 3)
        upserts = spark.createDataFrame(
            [(key, load_id) for key in upsert_keys], table.schema
        )
        table.merge(
            f"load {load_id}/x",
            upserts,
            spark.createDataFrame([(delete_key,)], "key int"),
        )
        current = {**versions[-1], **dict.fromkeys(upsert_keys, load_id)}
        versions.append(
            {key: value for key, value in current.items() if key != delete_key}
        )
        assert as_tuples(table.read()) == sorted(versions[-1].items())
    for load_id in range(8):
        assert as_tuples(table.read(before=f"load {load_id}/x")) == sorted(
            versions[load_id].items()
        )
    scanned_dirs = {path.split("/")[-2] for path in table.read().inputFiles()}
    assert scanned_dirs == {"_version=6", "_version=7"}
    for expired_version in range(3):
        shutil.rmtree(tmp_path / f"_version={expired_version}")
    table.merge("after clean-up", spark.createDataFrame([(0, 99)], table.schema))
    assert as_tuples(table.read()) == sorted({**versions[-1], 0: 99}.items())


def test_log_compaction_limits_directories_scanned(spark, tmp_path):
    log = KeyedTable(
        spark, str(tmp_path), "id bigint", snapshot_every=4, clustered_by=["id"]
    )
    for load_id in range(40):
        log.merge(str(load_id), spark.range(load_id, load_id + 1, numPartitions=1))
        assert len({path.split("/")[-2] for path in log.read().inputFiles()}) <= 7
    for load_id in (3, 15, 16, 39):
        assert as_tuples(log.read_load(str(load_id))) == [(load_id,)]
        assert as_tuples(log.read(before=str(load_id))) == [
            (i,) for i in range(load_id)
        ]
    assert log.read().count() == 40


@pytest.mark.parametrize(
    ("job", "source", "result", "statement"), STREAMS, ids=[case[2] for case in STREAMS]
)
def test_stream_tolerates_reordering_and_crashes(
    spark, tmp_path, job, source, result, statement
):
    tables = build_edge_case_tables()
    rows = tables.pop(source)
    random.Random(2).shuffle(rows)
    data_dir = write_source_tables(tmp_path / "in", **tables)
    out_dir = str(tmp_path / "out")
    write_rows(tmp_path / "in", source, rows[0::3], part=1)
    job(spark, data_dir, out_dir)
    for part, marker_written in ((2, False), (3, True)):
        write_rows(tmp_path / "in", source, rows[part - 1 :: 3], part)
        with pytest.MonkeyPatch.context() as patch, pytest.raises(
            StreamingQueryException
        ):
            inject_crash_at_commit_marker(patch, result, marker_written)
            job(spark, data_dir, out_dir)
    assert_same_rows(job(spark, data_dir, out_dir), run_sql(data_dir, statement))
    if job is updates.stream_csv_sales_load:
        loaded_sales = loaded_sales_table(spark, out_dir).read()
        assert_same_rows(loaded_sales, run_sql(data_dir, deliveries_sql.CSV_SALES_LOAD))


def test_outlier_alerts_are_inserted_updated_and_deleted(spark, tmp_path):
    tables = generate_stationary_sales_tables(1, 1, 92)
    sale_date, *keys, _, received_at = tables["daily_sales"].pop()
    data_dir = write_source_tables(tmp_path / "in", **tables)
    out_dir = str(tmp_path / "out")
    steps = [
        (1.0, []),
        (999.0, [(1000,)]),
        (5.0, [(1005,)]),
        (-1000.0, []),
        (995.0, [(1000,)]),
    ]
    for part, (units, alerts) in enumerate(steps, start=1):
        write_rows(
            tmp_path / "in",
            "daily_sales",
            [(sale_date, *keys, units, received_at)],
            part,
        )
        if units < 0:
            with pytest.MonkeyPatch.context() as patch, pytest.raises(
                StreamingQueryException
            ):
                inject_crash_at_commit_marker(patch, "alerts", written=False)
                updates.stream_outlier_alerts(spark, data_dir, out_dir)
        assert (
            as_tuples(updates.stream_outlier_alerts(spark, data_dir, out_dir), "units")
            == alerts
        )


def test_running_stream_picks_up_new_files(spark, tmp_path):
    sales = generate_stationary_sales_tables(2, 2, 10)["daily_sales"]
    data_dir = write_source_tables(tmp_path / "in", daily_sales=sales[::2])
    job = weekly_demand_job(stream_table(spark, data_dir, SALES), str(tmp_path / "out"))
    query = job.start("100 milliseconds")
    try:
        query.processAllAvailable()
        write_rows(tmp_path / "in", "daily_sales", sales[1::2], part=1)
        query.processAllAvailable()
    finally:
        query.stop()
    assert_same_rows(job.result.read(), run_sql(data_dir, updates_sql.WEEKLY_DEMAND))


def test_panel_merges_are_atomic_and_idempotent(spark, tmp_path, awkward_dir):
    sales = read_table(spark, awkward_dir, SALES)
    table = incremental.panel_table(spark, str(tmp_path / "panel"))
    for load_id in range(3):
        batch = sales.filter(f"pmod(hash(received_at), 3) = {load_id}")
        before = as_tuples(table.read())
        with pytest.MonkeyPatch.context() as patch, pytest.raises(SimulatedCrash):
            inject_crash_at_commit_marker(patch, "panel", written=False)
            incremental.merge_into_panel(table, f"load-{load_id}", batch, HISTORY)
        assert as_tuples(table.read()) == before
        for _ in range(2):
            incremental.merge_into_panel(table, f"load-{load_id}", batch, HISTORY)
    merged = table.read().drop("net_units")
    assert_same_rows(
        merged, run_sql(awkward_dir, panels_sql.CALENDAR_PANEL).select(merged.columns)
    )


def test_feature_merges_are_idempotent_and_write_only_changes(
    spark, tmp_path, awkward_dir
):
    sales = read_table(spark, awkward_dir, SALES)
    table = incremental.feature_table(spark, str(tmp_path), FOUR_LAGS)
    loads = [
        ("first", "IS DISTINCT FROM 'sent late'"),
        ("late", "= 'sent late'"),
        ("late", "IS NOT NULL"),
    ]
    for load_id, condition in loads:
        batch = sales.filter(f"store_id {condition}")
        incremental.merge_into_features(table, load_id, batch, HISTORY, FOUR_LAGS)
    merged = table.read().drop("is_imputed", "net_units")
    assert_same_rows(merged, run_sql(awkward_dir, features_sql.FULL_FEATURE_SET))
    rewritten = spark.read.parquet(str(tmp_path / "_version=1"))
    assert as_tuples(rewritten.select("product_id").distinct()) == [("P2",)]


def test_replaying_committed_load_triggers_no_spark_jobs(spark, tmp_path, awkward_dir):
    sales = read_table(spark, awkward_dir, SALES)
    sc = spark.sparkContext
    panel = incremental.panel_table(spark, str(tmp_path / "panel"))
    features = incremental.feature_table(spark, str(tmp_path / "features"), FOUR_LAGS)

    def merge_and_get_job_ids():
        existing_job_ids = set(sc.statusTracker().getJobIdsForGroup())
        incremental.merge_into_panel(panel, "all", sales, HISTORY)
        incremental.merge_into_features(features, "all", sales, HISTORY, FOUR_LAGS)
        sc._jsc.sc().listenerBus().waitUntilEmpty()
        return set(sc.statusTracker().getJobIdsForGroup()) - existing_job_ids

    with pytest.MonkeyPatch.context() as patch, pytest.raises(SimulatedCrash):
        inject_crash_at_commit_marker(patch, "features/_version=0", written=False)
        merge_and_get_job_ids()
    with pytest.raises(incremental.UnfinishedLoadError):
        incremental.merge_into_features(features, "another", sales, HISTORY, FOUR_LAGS)
    assert merge_and_get_job_ids() and not merge_and_get_job_ids()
    merged = features.read().drop("is_imputed", "net_units")
    assert_same_rows(merged, run_sql(awkward_dir, features_sql.FULL_FEATURE_SET))
