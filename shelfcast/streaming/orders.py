"""Incrementally update the order plan from a stream of stock counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from shelfcast.operators.joins import hint_shuffle_join
from shelfcast.operators.replenishment import with_order_qty
from shelfcast.operators.stock import first_per_pair
from shelfcast.settings import SERIES_KEY
from shelfcast.sources.keyed_table import KeyedTable
from shelfcast.streaming.job import StreamJob

_PLAN_SCHEMA = (
    "model string, week date, store_id string, product_id string, stock bigint, "
    "target_demand double, order_qty bigint"
)


def order_plan_job(
    stock_df: DataFrame, targets_df: DataFrame, folder: str
) -> StreamJob:
    """Maintain an order for each row of ``targets_df``, initially assuming zero stock.

    Each store-product pair uses the stock record with the lowest line number seen so far. A
    late-arriving record with a lower line number replaces it.
    """
    plan_table = KeyedTable(
        stock_df.sparkSession, f"{folder}/plan", _PLAN_SCHEMA, ["model", *SERIES_KEY]
    )
    plan_table.merge("no-stock", with_order_qty(targets_df.withColumn("stock", lit(0))))

    def process_batch(load_id: str, batch_df: DataFrame) -> None:
        usable_stock_df = batch_df.select(*SERIES_KEY, "usable_stock")
        updates_df = (
            plan_table.read(before=load_id)
            .join(hint_shuffle_join(usable_stock_df), list(SERIES_KEY))
            .filter(col("usable_stock") != col("stock"))
            .withColumn("stock", col("usable_stock"))
        )
        plan_table.merge(load_id, with_order_qty(updates_df))

    return StreamJob(first_per_pair(stock_df), process_batch, plan_table, folder)
