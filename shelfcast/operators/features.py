"""Features of a panel, and the audit that shows they do not look ahead."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import chain

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    count_if,
    create_map,
    explode,
    expr,
    get,
    lit,
    weekofyear,
    when,
)

from shelfcast.functions import rolling
from shelfcast.functions.numeric import total, zero_if_null
from shelfcast.functions.weeks import parse_week_number
from shelfcast.operators.histories import Histories
from shelfcast.operators.joins import look_up
from shelfcast.settings import SERIES_KEY, FeatureSet
from shelfcast.sources.schema import require_columns
from shelfcast.sources.sinks import write_scratch_partitions

# Per style, the statistics of each window after its mean.
ROLLING_STATISTICS = {
    "full": {
        "std": rolling.rolling_std,
        "min": rolling.rolling_min,
        "max": rolling.rolling_max,
        "zero_share": rolling.zero_share,
    },
    "compact": {
        "std": lambda window: zero_if_null(rolling.rolling_std(window)),
        "max": rolling.rolling_max,
    },
}
# The trend is the mean of the short window less the mean of the long one.
TREND_WINDOWS = (2, 4)
# Each peer feature is the previous week's mean demand over all series that share this id.
PEER_FEATURES = {"product_prev_mean": "product_id", "store_prev_mean": "store_id"}


class LeakageError(ValueError):
    """A feature table repeats a key or has a first lag that is not the previous demand."""


class EmptyPeriodError(ValueError):
    """There is no series to forecast."""


def history_columns(features: FeatureSet) -> list[str]:
    """Names of a feature set's lags and rolling statistics."""
    statistics = ["mean", *ROLLING_STATISTICS[features.style]]
    windowed = [
        f"{name}_{window}" for window in features.windows for name in statistics
    ]
    return [*(f"lag_{lag}" for lag in features.lags), *windowed]


def feature_columns(features: FeatureSet) -> list[str]:
    """Names of all that :func:`with_features` derives for a feature set."""
    if features.style == "compact":
        return [*history_columns(features), "week_number"]
    return [
        *history_columns(features),
        "trend",
        "iso_week",
        "week_index",
        *PEER_FEATURES,
    ]


def has_trend_windows(features: FeatureSet) -> bool:
    """Whether a feature set has both windows that the trend compares."""
    return set(TREND_WINDOWS) <= set(features.windows)


def trend(features: FeatureSet) -> Column:
    """The short mean less the long one; null if the feature set lacks either."""
    short, long = (col(f"mean_{window}") for window in TREND_WINDOWS)
    return short - long if has_trend_windows(features) else lit(None).cast("double")


def with_features(
    histories: Histories, features: FeatureSet, slots: range | None = None
) -> DataFrame:
    """The panel's rows of some slots, by default the observed ones, with their features.

    The full style runs a job for the peer means and reads ``histories`` twice, so pass them saved.
    """
    if features.style == "compact":
        return with_series_features(histories, features, slots)
    with_peers = histories.transform(_with_peer_histories, histories.observed).spread()
    previous = {name: get(name, col("slot") - 1) for name in PEER_FEATURES}
    return with_series_features(with_peers, features, slots).withColumns(previous)


def with_series_features(
    histories: Histories, features: FeatureSet, slots: range | None = None
) -> DataFrame:
    """:func:`with_features` without the peer means: all that a series tells by itself."""
    described = _with_history_features(histories.unfold(slots), features)
    if features.style == "compact":
        return described.withColumn("week_number", parse_week_number("week_label"))
    calendar = {"iso_week": weekofyear("week"), "week_index": col("slot") + 1}
    return described.withColumns({"trend": trend(features), **calendar})


def explode_peer_keys() -> Column:
    """Generator: a row per peer ``feature``, with the series' product or store as its ``owner``."""
    owners = create_map(
        *chain(*((lit(name), owner) for name, owner in PEER_FEATURES.items()))
    )
    return explode(owners).alias("feature", "owner")


def require_non_empty_panel(histories: Histories) -> None:
    """Fail if the upcoming period would have no rows."""
    if not histories.periods or histories.rows.isEmpty():
        raise EmptyPeriodError(
            "the coming week has no rows: sales lack dates, stores or products"
        )


def series_window(period: str = "week") -> WindowSpec:
    """The weekly rows of each series in time order."""
    return Window.partitionBy(*SERIES_KEY).orderBy(asc_nulls_last(period))


def audit_leakage(described: DataFrame, period: str = "week") -> DataFrame:
    """One row that judges a feature table from its own rows.

    ``duplicate_keys`` counts rows beyond the first per series and week. ``lag_mismatches`` counts
    rows whose ``lag_1`` is not the demand of the row before; it is null if keys repeat, as "the row
    before" then has no meaning.
    """
    weeks = described.groupBy(*SERIES_KEY, period).agg(
        count("*").alias("copies"),
        F.max("demand").alias("demand"),
        F.max("lag_1").alias("lag_1"),
    )
    counted = weeks.withColumn(
        "previous", F.lag("demand").over(series_window(period))
    ).agg(
        total("copies").alias("row_count"),
        total(col("copies") - 1).alias("duplicate_keys"),
        count_if(~col("lag_1").eqNullSafe(col("previous"))).alias("lag_mismatches"),
    )
    is_unique = col("duplicate_keys") == 0
    return counted.withColumns(
        {
            "lag_mismatches": when(is_unique, col("lag_mismatches")),
            "passed": is_unique & (col("lag_mismatches") == 0),
        }
    )


def require_no_leakage(
    described: DataFrame, lags: Sequence[int], period: str = "week"
) -> None:
    """Fail if a lag column is absent or the table does not pass :func:`leakage_audit`."""
    require_columns(
        described, {"lag_1", *(f"lag_{lag}" for lag in lags)}, "the feature table"
    )
    audit = audit_leakage(described, period).first()
    if audit.duplicate_keys:
        raise LeakageError(
            f"{audit.duplicate_keys} rows repeat a store, product and week"
        )
    if audit.lag_mismatches:
        raise LeakageError(
            f"lag_1 is not the previous demand in {audit.lag_mismatches} rows"
        )


def _with_history_features(panel: DataFrame, features: FeatureSet) -> DataFrame:
    """Add the lags and rolling statistics, and any further lags that those are made of."""
    steps = sorted({*features.lags, *range(1, max(features.windows) + 1)})
    means = {
        f"mean_{window}": rolling.rolling_mean(window) for window in features.windows
    }
    statistics = {
        f"{name}_{window}": statistic(window)
        for window in features.windows
        for name, statistic in ROLLING_STATISTICS[features.style].items()
    }
    return (
        panel.withColumns(rolling.lag_columns(steps))
        .withColumns(means)
        .withColumns(statistics)
    )


def _with_peer_histories(series: DataFrame, slots: range) -> DataFrame:
    """Add, under each peer feature's name, the mean history of the series' product or store."""
    mean_history = expr(
        f"array({', '.join(f'avg(demands[{slot}])' for slot in slots)})"
    )
    groups = series.select("demands", explode_peer_keys()).groupBy("feature", "owner")
    means = groups.agg(mean_history.alias("means"))
    # Stored apart, each table has a known size: a small one is joined without moving the series.
    for name, table in write_scratch_partitions(
        means, "feature", list(PEER_FEATURES)
    ).items():
        owner = series.schema[PEER_FEATURES[name]]
        ids = col("owner").cast(owner.dataType).alias(owner.name)
        series = look_up(
            series, table.select(ids, col("means").alias(name)), [owner.name], name
        )
    return series
