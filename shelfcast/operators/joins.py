"""Join helpers and join key validation.

No join uses a broadcast hint, because dimension tables can be arbitrarily large. Spark broadcasts
a side that it measures as small enough, and otherwise splits skewed partitions at runtime.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, isnotnull, lit, pmod, sequence

from shelfcast.session import get_shuffle_partitions
from shelfcast.settings import UNKNOWN_CATEGORY

MAX_MATCHES_IN_ONE_TASK = 100_000


class DuplicateKeyError(ValueError):
    """Raised when a table that should have unique keys contains duplicates."""


def find_duplicate_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the duplicate keys with their ``row_count``, treating nulls as equal."""
    return (
        rows.groupBy(*keys)
        .agg(count("*").alias("row_count"))
        .filter(col("row_count") > 1)
    )


def require_unique_keys(rows: DataFrame, keys: Sequence[str], table: str) -> None:
    """Raise on duplicate keys, reporting the table and one offending key. Triggers a Spark job."""
    duplicate_key = find_duplicate_keys(rows, keys).select(*keys).first()
    if duplicate_key is not None:
        raise DuplicateKeyError(f"{table} repeats the key {duplicate_key.asDict()}")


def hint_shuffle_join(rows: DataFrame) -> DataFrame:
    """Hint a sort-merge join to prevent a broadcast when both sides scale with the series count.

    Such tables compress so well that millions of rows can fall under the broadcast threshold.
    """
    return rows.hint("merge")


def look_up(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], *columns: str
) -> DataFrame:
    """Left join ``columns`` from ``table``; they are null where a join key is null or unmatched."""
    joined_df = rows.join(table.select(*keys, *columns), list(keys), "left")
    return joined_df.select(*rows.columns, *columns)


def look_up_all(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], *columns: str
) -> DataFrame:
    """Run :func:`look_up` on non-unique keys, returning one row per match. Triggers a Spark job.

    Spark cannot split skewed partitions on the right side of a left join. If ``table`` has a hot
    key, the matches come from an inner join, where Spark can handle skew on either side.
    """
    key_counts = table.dropna(subset=list(keys)).groupBy(*keys).count()
    if key_counts.filter(col("count") > MAX_MATCHES_IN_ONE_TASK).isEmpty():
        return look_up(rows, table, keys, *columns)
    matched_df = rows.join(table.select(*keys, *columns), list(keys))
    unmatched_df = rows.join(_reset_partitioning(key_counts), list(keys), "left_anti")
    return union_by_name([matched_df, unmatched_df]).select(*rows.columns, *columns)


def with_group_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    *aggregates: Column,
    over: DataFrame | None = None,
) -> DataFrame:
    """Add group-level aggregates to each row, computed from ``over`` or, by default, ``rows``.

    Unlike a window function, this never sends an entire skewed group to a single task.
    """
    aggregated_df = (rows if over is None else over).groupBy(*keys).agg(*aggregates)
    return look_up(
        rows,
        _reset_partitioning(aggregated_df),
        keys,
        *aggregated_df.columns[len(keys) :],
    )


def with_city(rows: DataFrame, stores: DataFrame) -> DataFrame:
    """Add each store's ``city``, defaulting to ``UNKNOWN_CATEGORY``."""
    return look_up(rows, stores, ["store_id"], "city").fillna(
        {"city": UNKNOWN_CATEGORY}
    )


def with_city_and_name(
    rows: DataFrame, products: DataFrame, stores: DataFrame
) -> DataFrame:
    """Add ``city`` and ``product_name``, keeping only the rows that have both."""
    product_names = products.select("product_id", "product_name").filter(
        isnotnull("product_name")
    )
    cities = stores.select("store_id", "city").filter(isnotnull("city"))
    return rows.join(product_names, "product_id").join(cities, "store_id")


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)


def build_assortment_grid(stores: DataFrame, products: DataFrame) -> DataFrame:
    """Build the Cartesian product of ``store_id`` and ``product_id``.

    The grid is hash-partitioned into tiles, and each id is replicated across its row or column of
    tiles. This turns the cross join into an equi-join with balanced tasks and no broadcast.
    """
    num_partitions = get_shuffle_partitions(stores.sparkSession)
    grid_width = math.isqrt(num_partitions)
    num_tiles = num_partitions // grid_width * grid_width
    row_start = pmod(F.hash("store_id"), lit(num_tiles // grid_width)) * grid_width
    column_start = pmod(F.hash("product_id"), lit(grid_width))
    row_tiles = sequence(row_start, row_start + grid_width - 1)
    column_tiles = sequence(column_start, lit(num_tiles - 1), lit(grid_width))
    left_df, right_df = (
        df.withColumn("tile", explode(tile_ids)).repartitionById(num_tiles, "tile")
        for df, tile_ids in ((stores, row_tiles), (products, column_tiles))
    )
    return left_df.join(right_df.hint("merge"), "tile").select("store_id", "product_id")


def _reset_partitioning(aggregated_df: DataFrame) -> DataFrame:
    """Rebalance, as Spark skips skew handling in joins that reuse an aggregation's partitioning."""
    return aggregated_df.hint("rebalance")
