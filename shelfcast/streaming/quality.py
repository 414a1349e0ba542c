"""Data quality metrics per received date, computed from a stream of sales."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, datediff, isnotnull, isnull

from shelfcast.functions.numeric import total
from shelfcast.functions.quantiles import all_not_null
from shelfcast.operators.joins import union_by_name
from shelfcast.settings import SERIES_KEY
from shelfcast.sources.keyed_table import KeyedTable
from shelfcast.sources.schema import SALES, require_columns
from shelfcast.streaming.job import StreamJob, distinct_dates

# A row is late if it arrives more than this many days after its sale date.
LATE_ARRIVAL_GRACE_DAYS = 1

_FOLDERS_PER_TIER = 8
_FIRST_SEEN_SCHEMA = (
    "sale_date date, store_id string, product_id string, units double, "
    "first_received date, replaces date"
)


def sales_quality_job(sales_df: DataFrame, folder: str) -> StreamJob:
    """Maintain counts of null, negative, late and duplicate sales rows per received date.

    Among identical rows, the earliest received is the original, even if it appears in a later
    batch. The first-seen date of each distinct row is therefore logged in a table, which unlike a
    state store can grow as large as the sales history. Compaction clusters the log by sale date,
    and each batch reads only the dates it contains.
    """
    require_columns(sales_df, ["received_at"], SALES.table)
    spark = sales_df.sparkSession
    checks = _quality_check_conditions()
    metric_names = ["row_count", *checks, "duplicate_rows"]
    schema = ", ".join(
        ["received_date date", *(f"{name} bigint" for name in metric_names)]
    )
    counters_table = KeyedTable(spark, f"{folder}/counters", schema, ["received_date"])
    first_seen_path = f"{folder}/sightings"
    first_seen_table = KeyedTable(
        spark, first_seen_path, _FIRST_SEEN_SCHEMA, (), _FOLDERS_PER_TIER, SALES.columns
    )

    def process_batch(load_id: str, batch_df: DataFrame) -> None:
        first_seen_table.merge(
            load_id,
            _get_first_seen_updates(batch_df, first_seen_table.read(before=load_id)),
        )
        # Count every row as a duplicate, then subtract first occurrences and add back any previous
        # first occurrence that is superseded by a row with an earlier received date.
        batch_counts_df = batch_df.groupBy("received_date").agg(
            count("*").alias("row_count"),
            *(count_if(condition).alias(name) for name, condition in checks.items()),
            count("*").alias("duplicate_rows"),
        )
        first_seen_counts_df = (
            first_seen_table.read_load(load_id)
            .groupBy("first_received", "replaces")
            .count()
        )
        adjustments = (
            first_seen_counts_df.select(
                col(date_column).alias("received_date"), delta.alias("duplicate_rows")
            )
            for date_column, delta in (
                ("first_received", -col("count")),
                ("replaces", col("count")),
            )
        )
        updated_df = (
            union_by_name(
                [counters_table.read(before=load_id), batch_counts_df, *adjustments]
            )
            .filter(isnotnull("received_date"))
            .groupBy("received_date")
            .agg(*(total(name).alias(name) for name in metric_names))
        )
        counters_table.merge(load_id, updated_df)

    received_df = sales_df.select(
        *SALES.columns, col("received_at").cast("date").alias("received_date")
    )
    return StreamJob(
        received_df, process_batch, counters_table, folder, has_state=False
    )


def _quality_check_conditions() -> dict[str, Column]:
    return {
        "null_dates": isnull("sale_date"),
        "null_keys": ~all_not_null(SERIES_KEY),
        "null_units": isnull("units"),
        "negative_units": col("units") < 0,
        "late_rows": datediff("received_date", "sale_date") > LATE_ARRIVAL_GRACE_DAYS,
    }


def _get_first_seen_updates(batch_df: DataFrame, first_seen_df: DataFrame) -> DataFrame:
    """Return distinct batch rows that are new or were received before their logged first-seen date."""
    sale_dates = distinct_dates(batch_df, "sale_date")
    date_filter = col("sale_date").isin([day for day in sale_dates if day is not None])
    if None in sale_dates:
        date_filter |= isnull("sale_date")
    return (
        union_by_name([first_seen_df.filter(date_filter), batch_df])
        .groupBy(*SALES.columns)
        .agg(
            F.min("received_date").alias("first_received"),
            F.min("first_received").alias("replaces"),
        )
        .filter(isnull("replaces") | (col("first_received") < col("replaces")))
        .sortWithinPartitions("sale_date")
    )
