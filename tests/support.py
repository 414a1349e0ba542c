"""Shared test helpers for querying Parquet tables with DuckDB and comparing results."""

from __future__ import annotations

import io
import threading
from collections.abc import Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager, redirect_stdout
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from shelfcast.sources.schema import DELIVERIES, ESTIMATES, SOURCE_SPECS


def run_sql(folder: str | Path, query: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in a folder."""
    with duckdb.connect() as connection:
        for spec in (*SOURCE_SPECS, ESTIMATES, DELIVERIES):
            path = Path(folder, f"{spec.table}.parquet")
            pattern = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(pattern)).create_view(spec.table)
        return connection.sql(query).to_arrow_table()


def assert_same_rows(actual: DataFrame, expected: DataFrame | pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order and floating-point error."""
    left = actual.toArrow()
    right = expected.toArrow() if isinstance(expected, DataFrame) else expected
    assert [(f.name, f.type) for f in left.schema] == [
        (f.name, f.type) for f in right.schema
    ]
    assert left.num_rows == right.num_rows
    left, right = _sort_table(left), _sort_table(right)
    for field in left.schema:
        actual_col = left[field.name]
        expected_col = right[field.name]
        if pa.types.is_floating(field.type):
            assert actual_col.is_null().equals(
                expected_col.is_null()
            ), f"nulls differ in {field.name}"
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=1e-9, atol=1e-9, err_msg=field.name
            )
        elif not actual_col.equals(expected_col):
            pairs = zip(left.to_pylist(), right.to_pylist())
            actual_row, expected_row = next(
                pair for pair in pairs if pair[0][field.name] != pair[1][field.name]
            )
            raise AssertionError(
                f"{field.name} differs: {actual_row} should be {expected_row}"
            )


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override Spark session settings, restoring them on exit."""
    original_settings = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


@contextmanager
def executor_losses(
    spark: SparkSession, times: int, seconds_apart: float = 1.0
) -> Iterator[None]:
    """Simulate up to ``times`` executor host failures while the context is active.

    Each failure makes the scheduler invalidate all shuffle output and recompute what it needs.
    """
    context = spark.sparkContext._jsc.sc()
    stop_event = threading.Event()
    host = context.env().blockManager().blockManagerId().host()

    def report_losses() -> None:
        for _ in range(times):
            if stop_event.wait(seconds_apart):
                return
            context.dagScheduler().workerRemoved("worker", host, "made up by a test")

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(report_losses)
        try:
            yield
        finally:
            stop_event.set()
    future.result()


def physical_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain()
    return buffer.getvalue()


def read_csv_output(folder: Path) -> pd.DataFrame:
    """Read a folder of CSV files into a pandas DataFrame without using Spark."""
    return pd.concat(map(pd.read_csv, folder.glob("*.csv")), ignore_index=True)


def as_pandas(df: DataFrame) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def as_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, with nulls first."""
    selected_df = df.select(*columns) if columns else df
    return sorted(
        map(tuple, selected_df.collect()),
        key=lambda row: [(v is not None, v) for v in row],
    )


def pinball_loss(actual, predicted, quantile: float) -> float:
    error = np.asarray(actual) - np.asarray(predicted)
    return float(np.maximum(quantile * error, (quantile - 1) * error).mean())


def _sort_table(table: pa.Table) -> pa.Table:
    exact_cols = {
        f.name: table[f.name] for f in table.schema if not pa.types.is_floating(f.type)
    }
    rounded_cols = {
        name: pc.round(table[name], 6)
        for name in table.column_names
        if name not in exact_cols
    }
    sort_keys = pa.table({**exact_cols, **rounded_cols})
    return table.take(
        pc.sort_indices(
            sort_keys, [(name, "ascending") for name in sort_keys.column_names]
        )
    )
