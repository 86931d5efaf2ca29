"""A keyed aggregate table that a stream updates incrementally, without a rewrite per batch."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from newsloom.session import write_to_noop_sink
from newsloom.sources import files
from newsloom.sources.tables import BATCH_FILE_PREFIX, Table
from newsloom.streaming.consumer import MicroBatch


@dataclass(frozen=True)
class IncrementalAggregateTable:
    """A merge-on-read table: batches append one row per updated key, and `combine` merges them.

    `combine` must preserve the schema and be associative, so that earlier compactions do not
    change the result. Every `min_batches` batches, the table is compacted if batch files make up
    more than half of its size, which keeps the rewrite cost proportional to the data ingested.
    """

    table: Table
    combine: Callable[[DataFrame], DataFrame]
    min_batches: int = 32

    def read(self, spark: SparkSession) -> DataFrame:
        """Return one row per key, as of the last completed batch."""
        return self.combine(self.table.create(spark).read(spark))

    def update(
        self, batch: MicroBatch, compute_updates: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Append `compute_updates(batch.rows)`, unless the batch was written before a restart."""
        spark = batch.rows.sparkSession
        if self.table.create(spark).holds(spark, batch.name):
            write_to_noop_sink(batch.rows)
            return
        # Compact before appending: this batch may be replayed, so it must stay identifiable by name.
        if (
            batch.number
            and batch.number % self.min_batches == 0
            and self._is_mostly_batches(spark)
        ):
            self.table.replace(self.read(spark))
        self.table.append(compute_updates(batch.rows), batch.name)

    def _is_mostly_batches(self, spark: SparkSession) -> bool:
        batch_bytes = files.get_total_bytes(
            spark, f"{self.table.path}/{BATCH_FILE_PREFIX}*"
        )
        return batch_bytes > files.get_total_bytes(spark, self.table.path) / 2
