"""Join, aggregation and scratch table helpers that handle skewed keys and duplicate or null ids."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    collect_set,
    crc32,
    explode,
    lit,
    pmod,
    struct,
    xxhash64,
)

from shelfcast.llm.texts import text_or_empty
from shelfcast.sources.sinks import write_scratch

# Maximum number of salt buckets that a single group is spread across.
NUM_SALT_BUCKETS = 4096
_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def version_hash() -> Column:
    """Return a hash that distinguishes different texts with the same (possibly null) ``doc_id``."""
    return xxhash64(col("doc_id").cast("long"), text_or_empty())


def select_versioned_documents(docs: DataFrame, *extra_columns: Column) -> DataFrame:
    """Select ``doc_id``, its ``version`` hash, a non-null ``text`` and any ``extra_columns``."""
    doc_id = col("doc_id").cast("long").alias("doc_id")
    return docs.select(
        doc_id,
        version_hash().alias("version"),
        text_or_empty().alias("text"),
        *extra_columns,
    )


def id_fold(num_folds: int) -> Column:
    """Return the CRC-32 of ``doc_id`` as a string, modulo ``num_folds``, or null for a null id."""
    return crc32(col("doc_id").cast("string").cast("binary")) % num_folds


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def with_document_attributes(
    docs: DataFrame,
    attributes_df: DataFrame,
    build_columns: Callable[[Column], dict[str, Column]],
) -> DataFrame:
    """Left-join ``attributes_df`` to the documents and set the columns from ``build_columns``.

    ``build_columns`` receives the matching row as a struct, which is null if there is no match.
    ``attributes_df`` must have at most one row per ``doc_id`` and ``version``.
    """
    struct_name = unique_column_name(docs, "facts")
    return (
        _join_document_attributes(docs, attributes_df, struct_name, "left")
        .withColumns(build_columns(col(struct_name)))
        .drop(struct_name)
    )


def exclude_documents(docs: DataFrame, excluded_df: DataFrame) -> DataFrame:
    """Anti-join the documents against ``excluded_df`` on ``doc_id`` and ``version``.

    The keys are materialized first so that Spark knows their size and can broadcast a small key
    set instead of shuffling the text.
    """
    keys_df = write_scratch(excluded_df.select("doc_id", "version").distinct())
    return _join_document_attributes(
        docs, keys_df, unique_column_name(docs, "listed"), "left_anti"
    )


def with_group_aggregates(
    df: DataFrame,
    group_key: str,
    salt_source: str,
    *aggregates: Column,
    having: Column | None = None,
) -> DataFrame:
    """Append group-level aggregates to each row, keeping only groups that satisfy ``having``.

    Groups are partially aggregated before the shuffle and joined back with a salt derived from the
    ``salt_source`` column, so a large group is not sent to a single task. ``df`` is read twice, and
    ``group_key`` must not contain nulls.
    """
    salted_df = df.withColumn(
        "salt", pmod(xxhash64(salt_source), lit(NUM_SALT_BUCKETS))
    )
    aggregated_df = salted_df.groupBy(group_key).agg(
        *aggregates, collect_set("salt").alias("salt")
    )
    if having is not None:
        aggregated_df = aggregated_df.filter(having)
    return salted_df.join(
        aggregated_df.withColumn("salt", explode("salt")), [group_key, "salt"]
    ).drop("salt")


def materialize_and_clean_shuffle(df: DataFrame) -> DataFrame:
    """Write ``df`` to a scratch table and have Spark delete its shuffle files immediately."""
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_KEY)
    conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        return write_scratch(df)
    finally:
        conf.set(_SHUFFLE_CLEANUP_KEY, previous_value)


def _join_document_attributes(
    docs: DataFrame, attributes_df: DataFrame, struct_name: str, how: str
) -> DataFrame:
    version_name = unique_column_name(docs, "version")
    attributes = col(struct_name)
    join_condition = col("doc_id").eqNullSafe(attributes["doc_id"]) & (
        col(version_name) == attributes["version"]
    )
    struct_df = attributes_df.select(struct("*").alias(struct_name))
    return (
        docs.withColumn(version_name, version_hash())
        .join(struct_df, join_condition, how)
        .drop(version_name)
    )
