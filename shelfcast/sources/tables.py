"""Read source tables from a folder: ``<table>.parquet``, falling back to the table's CSV file.

Either may be a single file or a folder of files.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from shelfcast.session import apply_session_defaults, run_concurrently
from shelfcast.sources import files
from shelfcast.sources.csv_files import read_csv, read_csv_strict
from shelfcast.sources.schema import (
    GRID_SALES,
    PRODUCTS,
    SOURCE_SPECS,
    STOCK,
    Sources,
    SourceSpec,
    conform_to_schema,
)


def table_path(folder: str, spec: SourceSpec) -> str:
    """Return the Parquet path of a source table under ``folder``."""
    return f"{folder}/{spec.table}.parquet"


def read_table(spark: SparkSession, folder: str, spec: SourceSpec) -> DataFrame:
    """Read and cast a source table. A missing required column raises an error naming the table."""
    apply_session_defaults(spark)
    path = table_path(folder, spec)
    csv_path = f"{folder}/{spec.file_name}"
    if (
        spec.file_name
        and not files.exists(spark, path)
        and files.exists(spark, csv_path)
    ):
        return read_csv(spark, csv_path, spec)
    df = spark.read.parquet(path)
    return conform_to_schema(df, spec.fitting(df.columns))


def read_tables(
    spark: SparkSession, folder: str, *specs: SourceSpec
) -> list[DataFrame]:
    """Read several source tables, listing and opening their files concurrently."""
    return run_concurrently(
        spark, *(partial(read_table, spark, folder, spec) for spec in specs)
    )


def read_sources(spark: SparkSession, folder: str) -> Sources:
    """Read the sales, stock, products and stores tables."""
    return Sources(*read_tables(spark, folder, *SOURCE_SPECS))


def read_strict_sources(spark: SparkSession, folder: str) -> Sources:
    """Read sales, stock and products. CSV parsing is strict and fails on an invalid date."""
    apply_session_defaults(spark)
    specs = (GRID_SALES, STOCK, PRODUCTS)
    if any(files.exists(spark, table_path(folder, spec)) for spec in specs):
        return Sources(*read_tables(spark, folder, *specs))
    return read_csv_strict(spark, *(f"{folder}/{spec.file_name}" for spec in specs))


def stream_table(
    spark: SparkSession,
    folder: str,
    spec: SourceSpec,
    max_files_per_trigger: int = 1000,
) -> DataFrame:
    """Read a Parquet source table as a stream of existing and newly arriving files."""
    apply_session_defaults(spark)
    path = table_path(folder, spec)
    reader = spark.readStream.schema(spark.read.parquet(path).schema)
    # The file stream source rejects a path to a single file but accepts a glob that matches it.
    path_glob = f"{path[:-1]}[{path[-1]}]"
    return conform_to_schema(
        reader.option("maxFilesPerTrigger", max_files_per_trigger).parquet(path_glob),
        spec,
    )
