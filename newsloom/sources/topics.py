"""News topic backends: a Kafka topic, or a directory of Parquet files that emulates one.

Both return records matching `schemas.RECORD_SCHEMA` and publish rows with `msg_value` and
`origin` columns.
"""

import time
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsloom import schemas
from newsloom.sources import files
from newsloom.sources.tables import Table

# Caps the micro-batch size while a lagging Kafka consumer catches up.
MAX_RECORDS_PER_BATCH = 50_000_000


@dataclass(frozen=True)
class FolderTopic:
    """A topic in a file-based log. `options` are passed to Spark's file source."""

    path: str
    name: str = "news"
    options: Mapping[str, str] = field(default_factory=dict)

    @property
    def log(self) -> Table:
        """The underlying log table, including records from other topics."""
        return Table(self.path, schemas.RECORD_SCHEMA, options=self.options)

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the topic's current records as a batch."""
        return self.log.read(spark).filter(F.col("topic") == self.name)

    def subscribe(
        self, spark: SparkSession, checkpoint: str, from_latest: bool
    ) -> DataFrame:
        """Stream the topic's records for the consumer whose offsets are stored in `checkpoint`."""
        marker_path = f"{checkpoint}/subscribed"
        if not files.exists(spark, marker_path):
            if from_latest:
                self._skip_backlog(spark, checkpoint)
            files.make_dirs(spark, marker_path)
        return self.log.read_stream(spark).filter(F.col("topic") == self.name)

    def publish(self, messages: DataFrame, batch_name: str | None = None) -> None:
        """Append records with null keys. Idempotent when `batch_name` is given.

        Each task writes one log partition. Offsets start at the current time in nanoseconds,
        which keeps them increasing across calls without reading the log.
        """
        row_index = F.monotonically_increasing_id().bitwiseAND(2**33 - 1)
        envelope = {
            "topic": F.lit(self.name),
            "msg_partition": F.spark_partition_id(),
            "msg_offset": row_index + time.time_ns(),
            "sent_at": F.current_timestamp(),
            "msg_key": F.lit(None).cast("string"),
        }
        self.log.append(messages.withColumns(envelope), batch_name)

    def _skip_backlog(self, spark: SparkSession, checkpoint: str) -> None:
        """Checkpoint the log's existing files as consumed without reading them."""
        writer = self.log.read_stream(spark).writeStream.foreachBatch(
            lambda batch_df, batch_id: None
        )
        writer = writer.option("checkpointLocation", checkpoint).trigger(
            availableNow=True
        )
        writer.start().awaitTermination()


@dataclass(frozen=True)
class KafkaTopic:
    """A topic on a Kafka cluster. `options` are passed to Spark's Kafka connector."""

    servers: str
    name: str = "news"
    options: Mapping[str, str] = field(default_factory=dict)
    format: str = "kafka"

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the topic's current records as a batch."""
        return self._records(spark, spark.read, "earliest")

    def subscribe(
        self, spark: SparkSession, checkpoint: str, from_latest: bool
    ) -> DataFrame:
        """Stream the topic's records. Offsets saved in `checkpoint` override `from_latest`."""
        return self._records(
            spark, spark.readStream, "latest" if from_latest else "earliest"
        )

    def publish(self, messages: DataFrame, batch_name: str | None = None) -> None:
        """Publish records with null keys and an `origin` header.

        Delivery is at-least-once, so a retry after a failure may produce duplicates.
        """
        header = F.struct(
            F.lit("origin").alias("key"), F.col("origin").cast("binary").alias("value")
        )
        records = messages.select(
            F.col("msg_value").alias("value"),
            F.when(F.col("origin").isNotNull(), F.array(header)).alias("headers"),
        )
        options = {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.name,
            **self.options,
        }
        records.write.format(self.format).mode("append").options(**options).save()

    def _records(self, spark: SparkSession, reader, starting_offsets: str) -> DataFrame:
        options = {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": starting_offsets,
            "includeHeaders": "true",
            "maxOffsetsPerTrigger": str(MAX_RECORDS_PER_BATCH),
            # Allow a hot partition's offset range to be split across multiple tasks.
            "minPartitions": str(spark.sparkContext.defaultParallelism),
            **self.options,
        }
        origin = F.get(
            F.filter("headers", lambda header: header["key"] == "origin"), 0
        )["value"]
        records = reader.format(self.format).options(**options).load()
        return records.select(
            "topic",
            F.col("partition").alias("msg_partition"),
            F.col("offset").alias("msg_offset"),
            F.col("timestamp").alias("sent_at"),
            F.col("key").cast("string").alias("msg_key"),
            F.col("value").cast("string").alias("msg_value"),
            origin.cast("string").alias("origin"),
        )


Topic = FolderTopic | KafkaTopic
