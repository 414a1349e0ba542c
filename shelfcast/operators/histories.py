"""Aggregate daily sales into one row per series, with gap-filled weekly demand as an array.

Daily rows are shuffled only here, after partial aggregation, so even a series with a third of all
sales causes no skew. Downstream joins process one row per series instead of one per week, and
panels, features and baselines are exploded from the arrays without another shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_repeat,
    coalesce,
    col,
    collect_list,
    concat,
    date_from_unix_date,
    explode,
    expr,
    get,
    isnotnull,
    lit,
    map_from_entries,
    struct,
    try_element_at,
    unix_date,
)
from pyspark.sql.types import ArrayType, DateType, StringType, StructField

from shelfcast.functions.weeks import next_period, week_label, week_start
from shelfcast.operators.joins import build_assortment_grid
from shelfcast.operators.weekly import to_weekly_entries, filter_date_range
from shelfcast.session import materialize, get_shuffle_partitions
from shelfcast.settings import SERIES_KEY, DateRange

WEEK = StructField("week", DateType())
WEEK_LABEL = StructField("week_label", StringType())
_FLOORED = "greatest({}, 0D)"
_ZERO_FILLED = "coalesce({}, 0D)"
# Up to this many weeks, aggregate daily rows directly into one wide row per series. Longer ranges
# would shuffle sparse rows, so they are aggregated by week first and then collected into arrays.
_MAX_WEEKS_SHUFFLED_WIDE = 26


@dataclass(frozen=True)
class Histories:
    """A panel with one row per series. A *slot* is a zero-based index into ``periods``.

    Attributes:
        rows: The series keys and two arrays indexed by slot: ``demands`` is gap-filled,
            and ``sums`` holds the raw net units, null where there were no sales rows.
        period: Name and type of the panel's period column.
        periods: The date, week label or number of each slot, in ascending order.
    """

    rows: DataFrame
    period: StructField
    periods: Sequence

    @property
    def observed(self) -> range:
        """The slots with observed demand; slice the range to get the first or last ones."""
        return range(len(self.periods))

    @property
    def upcoming(self) -> range:
        """The single slot to forecast, immediately after the last observed period."""
        return range(len(self.periods), len(self.periods) + 1)

    def slot_of(self, period: Column) -> Column:
        """Return the slot of ``period``, or -1 if it was not observed."""
        return array_position(self._period_list(), period).cast("int") - 1

    def unfold(self, slots: range | None = None) -> DataFrame:
        """Explode to one row per series and slot, using the observed slots by default.

        Adds ``slot``, the period, ``demand``, ``net_units`` and ``is_imputed``, which is 1 for
        an observed period without sales rows. The array columns are kept for computing lags.
        """
        slots = self.observed if slots is None else slots
        observed_periods = self._period_list()
        forecast_period = next_period(
            try_element_at(observed_periods, lit(-1)), self.period.dataType
        )
        demand = get("demands", "slot")
        net_units = get("sums", "slot")
        return self.rows.withColumn(
            "slot", explode(_typed_array(slots, "int"))
        ).withColumns(
            {
                self.period.name: get(
                    concat(observed_periods, array(forecast_period)), "slot"
                ),
                "demand": demand,
                "is_imputed": (net_units.isNull() & demand.isNotNull()).cast("int"),
                "net_units": net_units,
            }
        )

    def transform(self, func: Callable[..., DataFrame], *args, **kwargs) -> Histories:
        """Apply a transformation that preserves one row per series, such as adding attributes."""
        return replace(self, rows=func(self.rows, *args, **kwargs))

    def saved(self) -> Histories:
        """Materialize the histories so they can be reused without rescanning the sales."""
        return self.transform(materialize)

    def spread(self) -> Histories:
        """Repartition evenly across all shuffle partitions ahead of a large explode."""
        num_partitions = get_shuffle_partitions(self.rows.sparkSession)
        # Reverse the keys, or Spark would drop this shuffle as redundant with the aggregation's,
        # whose partitions it then coalesces based on their size before the explode.
        return replace(
            self, rows=self.rows.repartition(num_partitions, *reversed(SERIES_KEY))
        )

    def _period_list(self) -> Column:
        return lit(list(self.periods)).cast(ArrayType(self.period.dataType))


def build_calendar_histories(
    sales: DataFrame, date_range: DateRange, keys: Sequence[str] = SERIES_KEY
) -> Histories:
    """Build the calendar panel: every week in ``date_range`` for each series with sales in it.

    Product returns are netted against sales before weekly demand is floored at 0.
    """
    return build_histories_from_entries(
        to_weekly_entries(filter_date_range(sales, date_range), keys), date_range, keys
    )


def build_histories_from_entries(
    entries: DataFrame, date_range: DateRange, keys: Sequence[str] = SERIES_KEY
) -> Histories:
    """Build the calendar panel from new or stored rows with ``week`` and ``net_units`` columns."""
    weeks = date_range.weeks
    indexed_df = entries.withColumn(
        "slot", expr(f"datediff(week, DATE '{weeks[0]}') div 7")
    )
    return Histories(
        _aggregate_by_slot(indexed_df, keys, len(weeks), _FLOORED), WEEK, weeks
    )


def build_grid_histories(sales: DataFrame) -> Histories:
    """Build the grid panel: the Cartesian product of observed stores, products and weeks.

    Missing demand is zero-filled and negative demand is kept. Weeks with no sales rows have no slot.
    ``sales`` may provide a precomputed ``week_label`` instead of ``sale_date``.
    """
    week_key, labels = _collect_observed_weeks(sales)
    slot = array_position(lit(list(labels)), week_key) - 1 if labels else lit(-1)
    entries = sales.select(
        *SERIES_KEY, slot.alias("slot"), col("units").alias("net_units")
    )
    series_df = materialize(
        _aggregate_by_slot(entries, SERIES_KEY, len(labels), _ZERO_FILLED)
    )

    stores, products = (
        series_df.select(key).filter(isnotnull(key)).distinct() for key in SERIES_KEY
    )
    grid = build_assortment_grid(stores, products).join(
        series_df, list(SERIES_KEY), "left"
    )
    demands = coalesce("demands", array_repeat(lit(0.0), len(labels)))
    return Histories(
        grid.withColumn("demands", demands), WEEK_LABEL, list(labels.values())
    )


def _collect_observed_weeks(sales: DataFrame) -> tuple[Column, dict]:
    """Return a cheap week key expression and a chronological mapping of observed keys to labels.

    Collecting is safe because the calendar bounds the number of weeks, regardless of row count.
    """
    if WEEK_LABEL.name in sales.columns:
        week_key = col(WEEK_LABEL.name)
        label = col("week")
    else:
        week_key = unix_date(week_start("sale_date"))
        label = week_label(date_from_unix_date("week"))
    weeks_df = sales.select(week_key.alias("week")).distinct().dropna()
    return week_key, dict(sorted(weeks_df.select("week", label).collect()))


def _aggregate_by_slot(
    entries: DataFrame, keys: Sequence[str], num_slots: int, demand_sql: str
) -> DataFrame:
    """Sum ``net_units`` by series and ``slot``; the ``demand_sql`` template maps sums to demand."""
    if num_slots <= _MAX_WEEKS_SHUFFLED_WIDE:
        sum_exprs = [
            f"sum(net_units) FILTER (WHERE slot = {slot})" for slot in range(num_slots)
        ]
        sums = _typed_array(sum_exprs, "double")
        demands = _typed_array(map(demand_sql.format, sum_exprs), "double")
        return entries.groupBy(*keys).agg(sums.alias("sums"), demands.alias("demands"))
    return (
        entries.filter(isnotnull("slot"))
        .groupBy(*keys, "slot")
        .agg(F.sum("net_units").alias("net_units"))
        .groupBy(*keys)
        .agg(map_from_entries(collect_list(struct("slot", "net_units"))).alias("sums"))
        .withColumn(
            "sums", expr(f"transform(sequence(0, {num_slots - 1}), slot -> sums[slot])")
        )
        .withColumn(
            "demands", expr(f"transform(sums, units -> {demand_sql.format('units')})")
        )
    )


def _typed_array(elements: Iterable, element_type: str) -> Column:
    return expr(
        f"CAST(array({', '.join(map(str, elements))}) AS array<{element_type}>)"
    )
