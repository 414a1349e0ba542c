"""Streaming ingestion of delivered sales files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull, when

from shelfcast.sources.deliveries import check_headers, load_files
from shelfcast.sources.keyed_table import KeyedTable
from shelfcast.sources.schema import SALES
from shelfcast.streaming.job import StreamJob

_ROWS_SCHEMA = (
    "delivery_id bigint, row_no bigint, sale_date date, store_id string, product_id string, "
    "units double"
)
_RECEIPTS_SCHEMA = (
    "delivery_id bigint, status string, row_count bigint, null_dates bigint, first_date date, "
    "last_date date, units_total double"
)


def loaded_sales_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the table of parsed sales rows populated by :func:`sales_load_job`."""
    return KeyedTable(spark, f"{folder}/sales", _ROWS_SCHEMA)


def sales_load_job(deliveries_df: DataFrame, folder: str) -> StreamJob:
    """Append each sales file's parsed rows exactly once and record a receipt with load statistics.

    A file missing a required column adds no rows, and its receipt has status ``rejected``.
    """
    spark = deliveries_df.sparkSession
    sales_table = loaded_sales_table(spark, folder)
    receipts_table = KeyedTable(
        spark, f"{folder}/receipts", _RECEIPTS_SCHEMA, ["delivery_id"]
    )

    def process_batch(load_id: str, batch_df: DataFrame) -> None:
        sales_table.merge(load_id, load_files(batch_df, SALES))
        by_delivery = sales_table.read_load(load_id).groupBy("delivery_id")
        stats_df = by_delivery.agg(
            count("*").alias("row_count"),
            count_if(isnull("sale_date")).alias("null_dates"),
            F.min("sale_date").alias("first_date"),
            F.max("sale_date").alias("last_date"),
            F.sum("units").alias("units_total"),
        )
        status = when(col("status") == "ok", "loaded").otherwise("rejected")
        status_df = check_headers(batch_df, [SALES]).withColumn("status", status)
        receipts_table.merge(
            load_id, status_df.join(stats_df, "delivery_id", "left").fillna(0)
        )

    sales_files_df = deliveries_df.filter(col("file_name") == SALES.file_name)
    return StreamJob(
        sales_files_df, process_batch, receipts_table, folder, has_state=False
    )
