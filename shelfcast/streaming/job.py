"""Write a stream to tables with exactly-once semantics."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from shelfcast.sources.keyed_table import KeyedTable


@dataclass(frozen=True)
class StreamJob:
    """A stream of changed rows and a callback that applies each micro-batch to a ``result`` table.

    The checkpoint is stored in ``folder``, alongside the tables. On restart, Spark replays the
    uncommitted batch with the same load ID, and tables that already committed that load skip it.
    ``has_state`` indicates whether the changes come from a streaming aggregation.
    """

    changes: DataFrame
    apply: Callable[[str, DataFrame], None]
    result: KeyedTable
    folder: str
    has_state: bool = True

    def start(self, interval: str = "1 minute") -> StreamingQuery:
        """Start the query in the background with the given trigger interval."""
        return self._writer().trigger(processingTime=interval).start()

    def catch_up(self) -> DataFrame:
        """Process all data that arrived since the last run, then stop and return the result."""
        self._writer().trigger(availableNow=True).start().awaitTermination()
        return self.result.read()

    def _writer(self) -> DataStreamWriter:
        return (
            self.changes.writeStream.outputMode("update")
            .option("checkpointLocation", f"{self.folder}/progress")
            .foreachBatch(self._handle)
        )

    def _handle(self, batch_df: DataFrame, batch_id: int) -> None:
        try:
            if self.has_state:
                # State is committed only if the batch is fully consumed, even for a skipped load.
                batch_df.persist().count()
            self.apply(f"batch-{batch_id}", batch_df)
        finally:
            batch_df.unpersist()


def distinct_dates(df: DataFrame, column: str) -> list:
    """Collect the distinct dates in ``column``, including null. Low cardinality makes this safe."""
    return [row[0] for row in df.select(column).distinct().collect()]
