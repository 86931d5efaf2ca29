"""Micro-batch stream processing with checkpointed offsets for recovery after a restart."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from newsloom.sources import files
from newsloom.sources.topics import Topic

ROCKSDB_STATE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
# Tables keep a marker directory per batch. Markers are nested in groups of this size because
# months of short batches would exceed the per-directory entry limit.
BATCHES_PER_FOLDER = 1_000


@dataclass(frozen=True)
class MicroBatch:
    """A single micro-batch of a streaming query.

    On restart, Spark replays the last uncommitted batch under the same `name`, which is unique
    across queries. Sinks that use it as an idempotency key therefore get exactly-once writes.
    """

    rows: DataFrame
    number: int
    name: str


@dataclass(frozen=True)
class Consumer:
    """Checkpoint and trigger settings for running a streaming job.

    Offsets are stored in `checkpoint`. Without saved offsets, the job starts from the earliest
    record, or the latest with `from_latest`. It triggers a batch every `interval` until stopped,
    or with `until_drained` terminates after processing all available data.
    """

    checkpoint: str
    interval: str = "2 seconds"
    from_latest: bool = False
    until_drained: bool = False

    def has_consumed(self, spark: SparkSession) -> bool:
        """Return whether a previous run started at least one batch."""
        return (
            files.find_last_glob_match(spark, f"{self.checkpoint}/offsets/[0-9]*")
            is not None
        )

    def subscribe(self, spark: SparkSession, topic: Topic) -> DataFrame:
        """Stream the topic's records from this consumer's current offsets."""
        return topic.subscribe(spark, self.checkpoint, self.from_latest)

    def start(
        self,
        stream: DataFrame,
        batch_handler: Callable[[MicroBatch], None],
        output_mode: str = "append",
    ) -> StreamingQuery:
        """Start a query that calls `batch_handler` for each micro-batch."""

        def process_batch(rows: DataFrame, batch_id: int) -> None:
            query_id = rows.sparkSession.sparkContext.getLocalProperty(
                "sql.streaming.queryId"
            )
            group, index = divmod(batch_id, BATCHES_PER_FOLDER)
            batch_handler(
                MicroBatch(rows, batch_id, f"{query_id}-{group:07d}/{index:03d}")
            )

        writer = stream.writeStream.outputMode(output_mode).foreachBatch(process_batch)
        if self.until_drained:
            writer = writer.trigger(availableNow=True)
        else:
            writer = writer.trigger(processingTime=self.interval)
        return writer.option("checkpointLocation", self.checkpoint).start()


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Use the RocksDB state store for queries started in this context, unless already configured.

    The default provider keeps all state in executor memory, which unbounded state would exhaust.
    """
    unset_keys = [
        key for key in ROCKSDB_STATE_CONFIG if spark.conf.get(key, None) is None
    ]
    for key in unset_keys:
        spark.conf.set(key, ROCKSDB_STATE_CONFIG[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Temporarily persist a batch for reuse by multiple sinks. Lost blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
