"""Upsert new and late-arriving sales into stored tables without rereading historical sales.

Both tables keep each week's raw ``net_units``, because a late return must be netted against the
actual weekly sum rather than the floored demand. Merges are idempotent per load id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    collect_list,
    count_if,
    date_add,
    get,
    isnotnull,
    isnull,
    lit,
    map_from_entries,
    struct,
    try_element_at,
    when,
)

from shelfcast.functions.numeric import positive_part, total, zero_if_null
from shelfcast.operators.features import (
    PEER_FEATURES,
    history_columns,
    explode_peer_keys,
    with_series_features,
)
from shelfcast.operators.histories import (
    Histories,
    build_calendar_histories,
    build_histories_from_entries,
)
from shelfcast.operators.joins import look_up, hint_shuffle_join, union_by_name
from shelfcast.session import materialize, run_concurrently
from shelfcast.settings import SERIES_KEY, DateRange, FeatureSet
from shelfcast.sources.keyed_table import KeyedTable
from shelfcast.sources.sinks import write_scratch, write_scratch_partitions

PANEL_KEY = [*SERIES_KEY, "week"]
_PANEL_SCHEMA = "store_id string, product_id string, week date, demand double, is_imputed int, net_units double"
_PEER_KEY = ["feature", "owner", "week"]
_PEER_SCHEMA = "feature string, owner string, week date, demand double, series bigint"
# Maps each peer feature to its weekly product-level or store-level DataFrame.
_PeerTables = dict[str, DataFrame]


class UnfinishedLoadError(RuntimeError):
    """Raised when a previous load updated the peer totals but not the feature table."""


def panel_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the calendar panel table at ``path``."""
    return KeyedTable(spark, path, _PANEL_SCHEMA, PANEL_KEY)


def merge_into_panel(
    table: KeyedTable, load_id: str, sales: DataFrame, date_range: DateRange
) -> None:
    """Merge a load of sales into a panel covering ``date_range``.

    Writes only the affected weeks of existing series, and all weeks of new series.
    """
    if load_id in table.loads():
        return
    incoming_df = build_calendar_histories(sales, date_range).spread().unfold()
    existing_df = table.read().select(*PANEL_KEY, struct("net_units").alias("stored"))
    updates_df = (
        incoming_df.select(*PANEL_KEY, "net_units")
        .join(hint_shuffle_join(existing_df), PANEL_KEY, "left")
        .filter(isnotnull("net_units") | isnull("stored"))
        .withColumn("net_units", col("net_units") + zero_if_null("stored.net_units"))
        .withColumn("demand", positive_part("net_units"))
        .withColumn("is_imputed", isnull("net_units").cast("int"))
    )
    table.merge(load_id, updates_df)


def panel_changes(table: KeyedTable, load_id: str) -> DataFrame:
    """Return the current panel with each row's pre-load demand and its change type since then."""
    previous_df = table.read(before=load_id).select(
        *PANEL_KEY, struct("demand", "is_imputed").alias("before")
    )
    change_type = (
        when(isnull("before"), "inserted")
        .when(col("before") != struct("demand", "is_imputed"), "updated")
        .otherwise("unchanged")
    )
    joined_df = table.read().join(hint_shuffle_join(previous_df), PANEL_KEY, "left")
    return joined_df.select(
        *PANEL_KEY,
        "demand",
        "is_imputed",
        col("before.demand").alias("previous_demand"),
        change_type.alias("change_type"),
    )


def feature_table(
    spark: SparkSession, path: str, feature_set: FeatureSet
) -> KeyedTable:
    """Return the table at ``path`` that stores the panel and its full-style features."""
    history_schema = ", ".join(
        f"{name} double" for name in history_columns(feature_set)
    )
    context_schema = (
        "trend double, iso_week int, week_index int, "
        "product_prev_mean double, store_prev_mean double"
    )
    return KeyedTable(
        spark, path, f"{_PANEL_SCHEMA}, {history_schema}, {context_schema}", PANEL_KEY
    )


def merge_into_features(
    table: KeyedTable,
    load_id: str,
    sales: DataFrame,
    date_range: DateRange,
    feature_set: FeatureSet,
) -> None:
    """Merge a load of sales into a feature table and extend it to cover ``date_range``.

    Only series with new sales or new weeks are rebuilt, using their stored weekly sums. Peer means
    are maintained incrementally as sums and counts in an auxiliary table. Other existing rows are
    rewritten only if one of their two peer means changed. A partially applied load is not visible
    to readers and must be retried before any other load is merged.
    """
    if load_id in table.loads():
        return
    peer_table = KeyedTable(
        table.spark, f"{table.path}/_peers", _PEER_SCHEMA, _PEER_KEY
    )
    started_loads = peer_table.loads()
    latest_load_id = max(started_loads, key=started_loads.get, default=load_id)
    if latest_load_id != load_id and latest_load_id not in table.loads():
        raise UnfinishedLoadError(
            f"the load {latest_load_id} stopped halfway; merge it again first"
        )
    existing_df = table.read()
    rebuilt_histories, affected_keys = _rebuild_affected_series(
        existing_df, sales, date_range
    )
    changed_peers = _merge_peer_totals(
        peer_table, load_id, _with_previous_demand(rebuilt_histories.unfold())
    )
    peer_totals = peer_table.read().withColumn("mean", col("demand") / col("series"))
    peer_means = {
        name: peer_totals.filter(col("feature") == name) for name in PEER_FEATURES
    }

    updates_df = _recompute_feature_rows(
        rebuilt_histories, feature_set, peer_means, changed_peers
    )
    # A new week affects every series. Check the keys first to avoid shuffling the stored features.
    unaffected_keys = (
        existing_df.select(*SERIES_KEY)
        .distinct()
        .join(affected_keys, list(SERIES_KEY), "left_anti")
    )
    if not unaffected_keys.isEmpty():
        unaffected_df = existing_df.join(affected_keys, list(SERIES_KEY), "left_anti")
        updates_df = union_by_name(
            [updates_df, _refresh_peer_means(unaffected_df, peer_means, changed_peers)]
        )
    table.merge(load_id, updates_df)


def with_is_new_flag(table: KeyedTable, load_id: str) -> DataFrame:
    """Return the current rows, with ``is_new`` set for keys that did not exist before the load."""
    previous_df = table.read(before=load_id).select(
        *table.keys, lit(False).alias("is_new")
    )
    joined_df = table.read().join(
        hint_shuffle_join(previous_df), list(table.keys), "left"
    )
    return joined_df.fillna({"is_new": True})


def _rebuild_affected_series(
    existing_df: DataFrame, sales: DataFrame, date_range: DateRange
) -> tuple[Histories, DataFrame]:
    """Rebuild the series with new sales or missing weeks, and return their histories and keys.

    ``earlier_demands`` is null for slots that were not stored, and ``first_arrival`` is a series'
    first slot with new sales.
    """
    incoming_histories = build_calendar_histories(sales, date_range).saved()
    last_stored_week = existing_df.agg(F.max("week")).first()[0]
    keys_df = incoming_histories.rows.select(*SERIES_KEY)
    if last_stored_week is not None and last_stored_week < date_range.weeks[-1]:
        keys_df = keys_df.union(
            existing_df.filter(col("week") == last_stored_week).select(*SERIES_KEY)
        )
    affected_keys = write_scratch(keys_df.distinct())
    previous_df = existing_df.join(affected_keys, list(SERIES_KEY), "left_semi")
    previous_df = materialize(previous_df.select(*PANEL_KEY, "net_units", "demand"))

    incoming_df = incoming_histories.unfold().filter(isnotnull("net_units"))
    combined_df = union_by_name(
        df.select(*PANEL_KEY, "net_units") for df in (previous_df, incoming_df)
    )
    histories = build_histories_from_entries(combined_df, date_range)
    first_new_slots = incoming_df.groupBy(*SERIES_KEY).agg(
        F.min("slot").alias("first_arrival")
    )
    previous_demands = build_histories_from_entries(
        previous_df.withColumn("net_units", col("demand")), date_range
    ).rows
    previous_demands = previous_demands.withColumnRenamed("sums", "earlier_demands")
    histories = histories.transform(
        look_up, hint_shuffle_join(first_new_slots), SERIES_KEY, "first_arrival"
    )
    histories = histories.transform(
        look_up, hint_shuffle_join(previous_demands), SERIES_KEY, "earlier_demands"
    )
    return histories.saved(), affected_keys


def _with_previous_demand(weekly_df: DataFrame) -> DataFrame:
    return weekly_df.withColumn("earlier_demand", get("earlier_demands", "slot"))


def _recompute_feature_rows(
    histories: Histories,
    feature_set: FeatureSet,
    peer_means: _PeerTables,
    changed_peers: _PeerTables,
) -> DataFrame:
    """Recompute features for weeks that are new, have or follow new sales, or have stale peer means.

    All joins run before the series are exploded, so the wide weekly rows are never shuffled.
    """
    is_stale = isnull("earlier_demand") | (col("slot") >= col("first_arrival"))
    mean_by_week = map_from_entries(collect_list(struct("week", "mean")))
    for name, key_col in reversed(PEER_FEATURES.items()):
        grouped_means, grouped_changes = (
            _shift_to_next_week(tables[name], key_col).groupBy(key_col)
            for tables in (peer_means, changed_peers)
        )
        changes_col = f"{name}_moves"
        changed_weeks = grouped_changes.agg(collect_list("week").alias(changes_col))
        peer_df = write_scratch(
            look_up(
                grouped_means.agg(mean_by_week.alias(name)),
                changed_weeks,
                [key_col],
                changes_col,
            )
        )
        histories = histories.transform(look_up, peer_df, [key_col], name, changes_col)
        is_stale |= array_contains(changes_col, col("week"))
    updates_df = _with_previous_demand(
        with_series_features(histories, feature_set)
    ).filter(is_stale)
    return updates_df.withColumns(
        {name: try_element_at(name, col("week")) for name in PEER_FEATURES}
    )


def _refresh_peer_means(
    df: DataFrame, peer_means: _PeerTables, changed_peers: _PeerTables
) -> DataFrame:
    """Return only the rows with a stale peer mean, with both means refreshed."""
    df = df.withColumn("is_stale", lit(False))
    for name, key_col in PEER_FEATURES.items():
        change_flags = _shift_to_next_week(changed_peers[name], key_col).withColumn(
            "has_moved", lit(True)
        )
        df = look_up(df, change_flags, [key_col, "week"], "has_moved")
        df = df.withColumn("is_stale", col("is_stale") | col("has_moved")).drop(
            "has_moved"
        )
    df = df.filter("is_stale").drop(*PEER_FEATURES)
    for name, key_col in PEER_FEATURES.items():
        means_df = peer_means[name].withColumnRenamed("mean", name)
        df = look_up(
            df, _shift_to_next_week(means_df, key_col), [key_col, "week"], name
        )
    return df


def _merge_peer_totals(
    peer_table: KeyedTable, load_id: str, rebuilt_df: DataFrame
) -> dict[str, DataFrame]:
    """Apply deltas to the weekly product and store totals; return the changed keys per feature."""
    changed_df = rebuilt_df.filter(~col("demand").eqNullSafe(col("earlier_demand")))
    deltas = materialize(
        changed_df.select("week", "demand", "earlier_demand", explode_peer_keys())
        .groupBy(*_PEER_KEY)
        .agg(
            (total("demand") - total("earlier_demand")).alias("demand"),
            count_if(isnull("earlier_demand")).alias("series"),
        )
    )
    affected_totals = peer_table.read(before=load_id).join(
        hint_shuffle_join(deltas), _PEER_KEY, "left_semi"
    )
    sum_exprs = (F.sum(name).alias(name) for name in ("demand", "series"))
    updated_totals = (
        affected_totals.unionByName(deltas).groupBy(*_PEER_KEY).agg(*sum_exprs)
    )
    return run_concurrently(
        peer_table.spark,
        lambda: write_scratch_partitions(
            deltas.select(*_PEER_KEY), "feature", list(PEER_FEATURES)
        ),
        lambda: peer_table.merge(load_id, updated_totals),
    )[0]


def _shift_to_next_week(peer_df: DataFrame, key_col: str) -> DataFrame:
    """Rename ``owner`` to ``key_col`` and add a week, so peer rows join to the panel with a lag."""
    return peer_df.withColumnRenamed("owner", key_col).withColumn(
        "week", date_add("week", 7)
    )
