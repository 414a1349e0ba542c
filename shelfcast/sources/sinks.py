"""Output writers. Each overwrites existing output and returns the data read back from storage."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import concat_ws, count_if

from shelfcast.session import resolve_output_folder
from shelfcast.sources import files

# Use standard quoting and preserve whitespace: IDs that differ by a trailing space are distinct.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Spark reads "" as null unless it is given another null marker. Unicode reserves these
# characters for internal use, and they are never written.
_UNUSED_NULL_MARKER = "\ufdd0\ufdd1"


def write_parquet(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write a Parquet table, optionally partitioned by the given columns."""
    rows.write.mode("overwrite").partitionBy(*partition_by).parquet(path)
    stored_df = rows.sparkSession.read.schema(rows.schema).parquet(path)
    return stored_df.select(*rows.columns) if partition_by else stored_df


def write_scratch(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame as Parquet in the shared folder.

    Unlike a checkpoint, the result has size statistics, so Spark can decide whether to broadcast
    it before shuffling the other side of a join.
    """
    return write_parquet(rows, resolve_output_folder(rows.sparkSession, None))


def write_scratch_partitions(
    rows: DataFrame, column: str, names: Sequence[str]
) -> dict[str, DataFrame]:
    """Like :func:`write_scratch`, but partitioned by ``column``.

    Return one DataFrame per partition value in ``names``, each with its own size statistics.
    """
    spark = rows.sparkSession
    schema = rows.drop(column).schema
    folder = resolve_output_folder(spark, None)
    rows.write.partitionBy(column).parquet(folder)
    partition_paths = {
        name: files.glob(spark, f"{folder}/{column}={name}") for name in names
    }
    return {
        name: spark.read.schema(schema).parquet(*paths)
        for name, paths in partition_paths.items()
    }


def write_csv(rows: DataFrame, path: str) -> DataFrame:
    """Write a folder of CSV files with headers, one per task. All values round-trip exactly.

    The files are splittable on read unless a value contains a line break.
    """
    row_text = concat_ws(
        "", *(rows[name] for name, dtype in rows.dtypes if dtype == "string")
    )
    observation = Observation()
    observed_df = rows.observe(
        observation, count_if(row_text.contains("\n") | row_text.contains("\r"))
    )
    observed_df.write.mode("overwrite").options(**_CSV_OPTIONS).csv(path)
    reader = rows.sparkSession.read.schema(rows.schema).options(**_CSV_OPTIONS)
    return reader.csv(
        path, multiLine=any(observation.get.values()), nullValue=_UNUSED_NULL_MARKER
    )
