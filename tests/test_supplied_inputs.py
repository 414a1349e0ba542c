"""Tests for user-supplied inputs: week labels, custom CSV file names and prebuilt panels."""

from datetime import date

import pyarrow.csv
import pyarrow.parquet
import pytest
from pyspark.sql.functions import spark_partition_id

from shelfcast import cli
from shelfcast.operators.features import LeakageError
from shelfcast.operators.panel_features import with_panel_features
from shelfcast.plans import features_sql, panels, panels_sql
from shelfcast.session import materialize
from shelfcast.settings import COMPACT, FeatureSet
from shelfcast.sources.schema import MissingColumnsError
from tests.support import as_tuples, assert_same_rows, run_sql

WEEK_LABELLED_SALES_SQL = """
SELECT strftime(sale_date, '%G-W%V') AS week_label, store_id, product_id, units FROM daily_sales"""
EXPORT_QUERIES = {
    "sales": f"""SELECT units AS unidades_vendidas, week_label AS semana_anio,
                        product_id AS producto_id, store_id AS tienda_id FROM ({WEEK_LABELLED_SALES_SQL})""",
    "products": """SELECT product_id AS id_producto, unit_cost AS costo_unitario,
                          price AS precio_venta, holding_cost AS costo_almacenamiento_semanal
                   FROM product_catalog""",
    "stock": """SELECT store_id AS id_tienda, product_id AS id_producto, stock AS stock_actual
                FROM stock_snapshot""",
}


def test_cli_builds_compact_features_from_supplied_panel(spark, awkward_dir, tmp_path):
    pyarrow.parquet.write_table(
        run_sql(awkward_dir, panels_sql.CARTESIAN_PANEL), tmp_path / "grid"
    )
    cli.main(
        [
            "features",
            f"--panel={tmp_path}/grid",
            f"--output={tmp_path}",
            "--style=compact",
        ]
    )
    actual = spark.read.parquet(f"{tmp_path}/features")
    assert_same_rows(actual, run_sql(awkward_dir, features_sql.COMPACT_FEATURE_SET))


def test_supplied_panel_is_validated_but_not_gap_filled_or_clipped(spark):
    week_1 = date(2024, 1, 1)
    week_2 = date(2024, 1, 8)
    week_6 = date(2024, 2, 5)
    rows = [
        ("A", "P", week_6, 9.0, "c"),
        ("A", "P", week_1, -2.0, "a"),
        ("B", "P", week_1, 6.0, None),
    ]
    rows += [("B", "P", week_2, 0.0, "b"), ("B", "P", week_6, float("nan"), "d")]
    panel = spark.createDataFrame(
        rows, ["store_id", "product_id", "week", "demand", "slot"]
    )
    actual = with_panel_features(panel, FeatureSet("short", lags=(1,), windows=(2,)))
    cols = (
        "week_index",
        "slot",
        "demand",
        "lag_1",
        "mean_2",
        "zero_share_2",
        "product_prev_mean",
    )
    assert as_tuples(actual, "store_id", *cols) == [
        ("A", 1, "a", -2, None, None, 0, None),
        ("A", 3, "c", 9, -2, -2, 0, 0),
        ("B", 1, None, 6, None, None, 0, None),
        ("B", 2, "b", 0, 6, 6, 0, 2),
        ("B", 3, "d", None, 0, 3, 0.5, 0),
    ]
    with pytest.raises(LeakageError, match="1 rows repeat"):
        with_panel_features(panel.union(panel.limit(1)))
    with pytest.raises(MissingColumnsError, match="week_label"):
        with_panel_features(panel, COMPACT)


def test_large_panel_uses_more_partitions_without_changing_features(spark, monkeypatch):
    panel = spark.range(24_000).selectExpr(
        "string(id div 12) AS store_id",
        "string(id div 6 % 2) AS product_id",
        "date_add(DATE '2024-01-01', int(id % 6 * 7)) AS week",
        "double(id % 11) AS demand",
    )
    expected = with_panel_features(panel)
    monkeypatch.setattr("shelfcast.operators.panel_features.MAX_ROWS_PER_TASK", 1_000)
    actual = with_panel_features(panel)
    partition_sizes = (
        materialize(actual).groupBy(spark_partition_id()).count().collect()
    )
    assert max(row["count"] for row in partition_sizes) < 1_500
    assert_same_rows(actual, expected)
