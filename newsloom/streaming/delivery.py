"""Consumers that copy, preview and track the progress of raw topic records."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from newsloom import schemas
from newsloom.operators import messages
from newsloom.session import repartition_small_scan
from newsloom.sources.tables import Table
from newsloom.sources.topics import Topic
from newsloom.streaming.consumer import MicroBatch, Consumer, cached
from newsloom.streaming.running_table import IncrementalAggregateTable

DELIVERED_RECORD = (
    f"{schemas.POSITION_SCHEMA}, sent_at timestamp, msg_key string, msg_value string"
)
PREVIEWED_RECORD = f"batch_no bigint, n_records bigint, {DELIVERED_RECORD}"
PROGRESS = (
    "msg_partition int, n_records bigint, n_accepted bigint, n_rejected bigint, n_late bigint, "
    "last_offset bigint, last_sent_at timestamp"
)
PREVIEW_ROWS = 10
# Offset bucket size. Bounds each window partition so it never spans a whole large topic partition.
OFFSETS_PER_STRETCH = 2**20


def deliver_records(
    spark: SparkSession, topic: Topic, sink: Table, consumer: Consumer
) -> StreamingQuery:
    """Append every record to `sink` unchanged, and show the first ten of each batch."""
    sink.create(spark)

    def process_batch(batch: MicroBatch) -> None:
        sink.append(batch.rows, batch.name)
        batch.rows.select("msg_key", "msg_value").show(PREVIEW_ROWS, truncate=80)

    return consumer.start(consumer.subscribe(spark, topic), process_batch)


def preview_batches(
    spark: SparkSession, topic: Topic, sink: Table, consumer: Consumer
) -> StreamingQuery:
    """Show the ten latest records of each batch and append them to `sink` with the batch size."""
    sink.create(spark)

    def process_batch(batch: MicroBatch) -> None:
        latest_df = batch.rows.orderBy(*map(F.desc, messages.MESSAGE_ORDER)).limit(
            PREVIEW_ROWS
        )
        metadata = {"batch_no": batch.number, "n_records": batch.rows.count()}
        metadata = {
            name: F.lit(value).cast("bigint") for name, value in metadata.items()
        }
        with cached(latest_df.withColumns(metadata)) as preview_df:
            sink.append(preview_df, batch.name)
            preview_df.select(*metadata, "msg_key", "msg_value").show(
                PREVIEW_ROWS, truncate=80
            )

    return consumer.start(consumer.subscribe(spark, topic), process_batch)


def progress_table(path: str) -> IncrementalAggregateTable:
    """Return a table of the last offset and accepted, rejected and late counts per partition."""

    def merge_progress(df: DataFrame) -> DataFrame:
        sum_aggs = [
            F.sum(name).alias(name) for name in df.columns if name.startswith("n_")
        ]
        max_aggs = [F.max(name).alias(name) for name in ("last_offset", "last_sent_at")]
        return df.groupBy("msg_partition").agg(*sum_aggs, *max_aggs)

    return IncrementalAggregateTable(Table(path, PROGRESS), merge_progress)


def track_progress(
    spark: SparkSession,
    topic: Topic,
    progress: IncrementalAggregateTable,
    consumer: Consumer,
    late_seconds: int = 3_600,
) -> StreamingQuery:
    """Maintain a `progress_table`, assuming each topic partition delivers records in offset order.

    A record is late if it was sent more than `late_seconds` before one at a lower offset.
    """

    def compute_updates(records: DataFrame) -> DataFrame:
        return _compute_batch_progress(
            records, progress.read(records.sparkSession), late_seconds
        )

    stream = consumer.subscribe(spark, topic)
    return consumer.start(stream, lambda batch: progress.update(batch, compute_updates))


def _compute_batch_progress(
    records: DataFrame, progress_df: DataFrame, late_seconds: int
) -> DataFrame:
    """Compute batch metrics, taking the running max `sent_at` across then within offset buckets."""
    offset_bucket = F.floor(F.col("msg_offset") / OFFSETS_PER_STRETCH).alias("stretch")
    bucket_window = Window.partitionBy("msg_partition").orderBy("stretch")
    preceding_max = F.max("peak").over(
        bucket_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    preceding_max_df = (
        records.groupBy("msg_partition", offset_bucket)
        .agg(F.max("sent_at").alias("peak"))
        .join(
            progress_df.select("msg_partition", "last_sent_at"), "msg_partition", "left"
        )
        .withColumn("peak", F.greatest(preceding_max, "last_sent_at"))
        .drop("last_sent_at")
    )

    keys = ["msg_partition", "stretch"]
    running_max = F.greatest(
        "peak", F.max("sent_at").over(Window.partitionBy(keys).orderBy("msg_offset"))
    )
    is_late = (
        F.unix_micros(running_max) - F.unix_micros("sent_at") > late_seconds * 1_000_000
    )
    return (
        messages.decode(repartition_small_scan(records))
        .select(*messages.MESSAGE_ORDER, "reason", offset_bucket)
        .join(preceding_max_df, keys)
        .withColumn("is_late", is_late)
        .groupBy("msg_partition")
        .agg(
            F.count("*").alias("n_records"),
            F.count_if(F.col("reason").isNull()).alias("n_accepted"),
            F.count("reason").alias("n_rejected"),
            F.count_if("is_late").alias("n_late"),
            F.max("msg_offset").alias("last_offset"),
            F.max("sent_at").alias("last_sent_at"),
        )
    )
