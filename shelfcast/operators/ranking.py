"""Distributed ranking and exact quantiles that avoid moving a whole table or group to one task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    floor,
    isnotnull,
    lit,
    row_number,
    spark_partition_id,
    when,
)

from shelfcast.functions.numeric import zero_if_null
from shelfcast.session import materialize


def running_total(
    df: DataFrame, order_by: Sequence[Column], weight: Column, by: Sequence[str] = ()
) -> DataFrame:
    """Add the cumulative sum of ``weight`` as ``running`` and the group total as ``overall``.

    A plain window would sort each group in one task. Instead, this range-partitions the rows by
    sort key, sums within each partition, and adds the totals of the preceding partitions.
    """
    partitioned = df.repartitionByRange(*by, *order_by).withColumn(
        "_range", spark_partition_id()
    )
    # Range boundaries are sampled, so materialize to give both join sides the same partition IDs.
    partitioned = materialize(partitioned)
    group_window = Window.partitionBy(*by)
    preceding_window = group_window.orderBy("_range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = (
        partitioned.groupBy(*by, "_range")
        .agg(F.sum(weight).alias("_weight"))
        .withColumn("_offset", zero_if_null(F.sum("_weight").over(preceding_window)))
        .withColumn("overall", F.sum("_weight").over(group_window))
    )
    partition_window = Window.partitionBy(*by, "_range").orderBy(*order_by)
    local_sum = F.sum(weight).over(
        partition_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    joined = partitioned.join(offsets, [*by, "_range"])
    return joined.select(
        *df.columns, (col("_offset") + local_sum).alias("running"), "overall"
    )


def with_row_number(df: DataFrame, order_by: Sequence[Column], name: str) -> DataFrame:
    """Add a global 1-based row number in the given order, without a single-partition sort."""
    return (
        running_total(df, order_by, lit(1))
        .withColumnRenamed("running", name)
        .drop("overall")
    )


def place(*order_by: Column | str, by: Sequence[str] = ()) -> Column:
    """Return a 1-based row number as ``place``, for small inputs like a top ten or model list."""
    return row_number().over(Window.partitionBy(*by).orderBy(*order_by)).alias("place")


def exact_quantiles(
    df: DataFrame, by: Sequence[str], value_col: str, levels: Mapping[str, float]
) -> DataFrame:
    """Compute exact, linearly interpolated quantiles per group, ignoring null keys and values.

    Spark's ``percentile`` holds all of a group's distinct values in one task's memory. This
    ranks the values across tasks and selects those at the required positions.
    """
    counts = df.filter(isnotnull(value_col)).groupBy(*by, value_col).count()
    ranked = running_total(counts, [col(value_col)], col("count"), by)

    def get_value_at_rank(rank: Column) -> Column:
        contains_rank = rank.between(col("running") - col("count"), col("running") - 1)
        return F.max(when(contains_rank, col(value_col)))

    def interpolate_quantile(level: float) -> Column:
        position = (col("overall") - 1) * level
        lower = get_value_at_rank(floor(position))
        upper = get_value_at_rank(ceil(position))
        return lower + F.max(position - floor(position)) * (upper - lower)

    quantiles = (
        interpolate_quantile(level).alias(name) for name, level in levels.items()
    )
    return ranked.groupBy(*by).agg(*quantiles)
