"""A versioned Parquet table that applies loads sequentially, each exactly once."""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, isnull, lit, row_number
from pyspark.sql.types import StructType

from shelfcast.sources import files

_COMMIT_MARKER_PATTERN = re.compile(
    r"/_version=(?P<version>\d+)/_load-(?P<load>[^/]*)$"
)
_METADATA_SCHEMA = "_removed boolean, _carried boolean, _version int"
# Keys compress so well that file size is a poor estimate, so the threshold is a row count.
_MAX_KEYS_BROADCAST = 500_000


@dataclass(frozen=True)
class KeyedTable:
    """A plain Parquet table that supports upserts from one writer at a time.

    Each load writes only its changed rows to a new version folder, followed by an empty commit
    marker named after the load ID. Readers see only committed versions and take the latest row per
    key. Loads are therefore atomic and idempotent: partial writes are invisible and replays are
    skipped.

    Every ``snapshot_every``-th load writes a full snapshot instead, which bounds the number of
    folders a reader opens. Folders older than the second-to-last snapshot are needed only to read
    old versions and to detect replays of their loads, and the table owner may delete them.

    Keys must be non-null; a table without ``keys`` is append-only. Append-only tables use tiered
    compaction: every ``snapshot_every`` folders in a tier are rewritten as one folder in the next,
    range-partitioned by ``clustered_by``. Each row is thus rewritten only a few times, and a reader
    opens fewer than ``snapshot_every`` folders per tier and skips irrelevant ranges.
    """

    spark: SparkSession
    path: str
    schema: str
    keys: Sequence[str] = ()
    snapshot_every: int = 16
    clustered_by: Sequence[str] = ()

    def __post_init__(self) -> None:
        if self.snapshot_every < 2:
            raise ValueError("snapshot_every must be at least 2")

    def loads(self) -> dict[str, int]:
        """Return a mapping from each committed load ID to its version number."""
        markers = map(
            _COMMIT_MARKER_PATTERN.search,
            files.glob(self.spark, f"{self.path}/_version=*/_load-*"),
        )
        return {unquote(marker["load"]): int(marker["version"]) for marker in markers}

    def read(self, before: str | None = None) -> DataFrame:
        """Read the current rows, or the state prior to load ``before``, committed or not."""
        load_versions = self.loads()
        num_versions = load_versions.get(before, _next_version(load_versions))
        if num_versions == 0:
            return self.spark.createDataFrame([], self.schema).limit(0)
        return self._without_marks(self._latest(num_versions))

    def read_load(self, load_id: str) -> DataFrame:
        """Read the rows that a committed load added to an append-only table."""
        version_df = self._stored([self.loads()[load_id]])
        return self._without_marks(version_df.filter(isnull("_carried")))

    def merge(
        self, load_id: str, df: DataFrame, removed: DataFrame | None = None
    ) -> None:
        """Upsert ``df`` and delete the keys in ``removed``. Skip loads already committed."""
        load_versions = self.loads()
        if load_id in load_versions:
            return
        version = _next_version(load_versions)
        changes_df = df.to(self._type).withColumn("_removed", lit(False))
        if removed is not None:
            tombstones_df = removed.select(*self.keys, lit(True).alias("_removed"))
            changes_df = changes_df.unionByName(tombstones_df, allowMissingColumns=True)
        if self.keys and version > 0 and version % self.snapshot_every == 0:
            changes_df = self._overlay(self._latest(version), changes_df).filter(
                ~col("_removed")
            )
        versions_to_compact = set(self._tiers(version)) - set(self._tiers(version + 1))
        if versions_to_compact and not self.keys:
            changes_df = self._compacted(sorted(versions_to_compact), changes_df)
        folder = self._folder(version)
        changes_df.drop("_version").write.mode("overwrite").parquet(folder)
        files.write_text(self.spark, f"{folder}/_load-{quote(load_id, safe='')}", "")

    @property
    def _type(self) -> StructType:
        return StructType.fromDDL(self.schema)

    def _folder(self, version: int) -> str:
        return f"{self.path}/_version={version}"

    def _stored(self, versions: Sequence[int]) -> DataFrame:
        reader = self.spark.read.schema(f"{self.schema}, {_METADATA_SCHEMA}")
        return reader.option("basePath", self.path).parquet(
            *map(self._folder, versions)
        )

    def _tiers(self, num_versions: int) -> list[int]:
        """Return the versions holding the first ``num_versions`` loads of an append-only table."""
        versions, loads_per_folder = [], 1
        while num_versions:
            while num_versions % (loads_per_folder * self.snapshot_every):
                versions.append(num_versions - 1)
                num_versions -= loads_per_folder
            loads_per_folder *= self.snapshot_every
        return versions

    def _compacted(self, versions: Sequence[int], new_df: DataFrame) -> DataFrame:
        existing_df = self._stored(versions).withColumn("_carried", lit(True))
        df = new_df.unionByName(existing_df, allowMissingColumns=True)
        if not self.clustered_by:
            return df
        return df.repartitionByRange(*self.clustered_by).sortWithinPartitions(
            *self.clustered_by
        )

    def _latest(self, num_versions: int) -> DataFrame:
        """Return the latest change per key across the first ``num_versions`` loads."""
        if not self.keys:
            return self._stored(self._tiers(num_versions))
        snapshot_version = (
            (num_versions - 1) // self.snapshot_every * self.snapshot_every
        )
        delta_versions = range(snapshot_version + 1, num_versions)
        if not delta_versions:
            return self._stored([snapshot_version])
        changes_df = self._stored(delta_versions)
        can_broadcast = changes_df.count() <= _MAX_KEYS_BROADCAST
        if len(delta_versions) > 1:
            rank = row_number().over(
                Window.partitionBy(*self.keys).orderBy(desc("_version"))
            )
            changes_df = (
                changes_df.withColumn("_age", rank)
                .filter(col("_age") == 1)
                .drop("_age")
            )
        return self._overlay(
            self._stored([snapshot_version]), changes_df, can_broadcast
        )

    def _overlay(
        self, base_df: DataFrame, changes_df: DataFrame, can_broadcast: bool = False
    ) -> DataFrame:
        """Apply changes with an anti-join, so small change sets avoid shuffling the base table."""
        keys_df = changes_df.select(*self.keys)
        unchanged_df = base_df.join(
            keys_df if can_broadcast else keys_df.hint("merge"), list(self.keys), "anti"
        )
        return changes_df.unionByName(unchanged_df, allowMissingColumns=True)

    @staticmethod
    def _without_marks(changes_df: DataFrame) -> DataFrame:
        return changes_df.filter(~col("_removed")).drop(
            "_removed", "_carried", "_version"
        )


def _next_version(load_versions: dict[str, int]) -> int:
    return max(load_versions.values(), default=-1) + 1
