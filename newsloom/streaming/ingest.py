"""Streaming ingestion of articles from the fetch log to the topic, and from the topic to tables."""

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from newsloom import schemas
from newsloom.functions.ids import timestamped_id
from newsloom.functions.markup import Selector
from newsloom.operators import messages, pages, versions
from newsloom.operators.ranking import get_latest_per_key
from newsloom.session import repartition_small_scan
from newsloom.sources.stores import Store
from newsloom.sources.tables import Table
from newsloom.sources.topics import Topic
from newsloom.streaming.consumer import MicroBatch, Consumer, cached, state_on_disk
from newsloom.streaming.running_table import IncrementalAggregateTable

LATEST_VERSION_SCHEMA = (
    f"{schemas.ITEM_SCHEMA}, sent_at timestamp, {schemas.POSITION_SCHEMA}, first_sent_at timestamp, "
    "n_messages bigint"
)


def publish_fetches(
    spark: SparkSession,
    fetch_log: Table,
    topic: Topic,
    crawler_name: str,
    consumer: Consumer,
    item_selectors: Mapping[str, Selector] = pages.ITEM_SELECTORS,
) -> StreamingQuery:
    """Publish an item for each successful article fetch, with the fetch id as its origin.

    Fetches are deduplicated by id with no watermark, so the state store retains every article
    fetch id, but no text. Pages are parsed before the shuffle.
    """
    successful_df = fetch_log.read_stream(spark).filter(pages.is_successful_fetch())
    parsed_df = pages.extract_items(
        successful_df.select("fetch_id", "url", "html"), item_selectors
    )
    items = pages.filter_complete_articles(parsed_df)
    deduplicated_df = items.mapInArrow(
        _deduplicate_fetches_locally, items.schema
    ).dropDuplicates(["fetch_id"])
    encoded_df = messages.encode(deduplicated_df, crawler_name, origin="fetch_id")
    with state_on_disk(spark):
        return consumer.start(
            encoded_df, lambda batch: topic.publish(batch.rows, batch.name)
        )


def store_messages(
    spark: SparkSession,
    topic: Topic,
    store: Store,
    quarantine: Table,
    consumer: Consumer,
) -> StreamingQuery:
    """Append valid messages to the document store and quarantine the rest."""
    store.create(spark)
    quarantine.create(spark)
    doc_id = timestamped_id(F.col("sent_at"), "topic", *schemas.POSITION_FIELDS)

    def process_batch(batch: MicroBatch) -> None:
        with cached(
            messages.validate_required_fields(
                messages.decode(repartition_small_scan(batch.rows))
            )
        ) as validated_df:
            store.append(
                messages.filter_accepted(validated_df).withColumn("doc_id", doc_id),
                batch.name,
            )
            quarantine.append(messages.filter_rejected(validated_df), batch.name)

    return consumer.start(consumer.subscribe(spark, topic), process_batch)


def latest_versions_table(path: str) -> IncrementalAggregateTable:
    """Return a table of the latest message, message count and earliest send time per link."""

    def merge_versions(df: DataFrame) -> DataFrame:
        renamed_df = df.withColumnsRenamed(
            {"first_sent_at": "first", "n_messages": "n"}
        )
        aggs = F.min("first").alias("first_sent_at"), F.sum("n").alias("n_messages")
        return get_latest_per_key(
            renamed_df, ["link"], messages.MESSAGE_ORDER, *aggs
        ).select(*df.columns)

    return IncrementalAggregateTable(Table(path, LATEST_VERSION_SCHEMA), merge_versions)


def upsert_latest(
    spark: SparkSession,
    topic: Topic,
    latest: IncrementalAggregateTable,
    consumer: Consumer,
) -> StreamingQuery:
    """Maintain a `latest_versions_table`. Late messages count but never overwrite newer ones."""

    def compute_updates(records: DataFrame) -> DataFrame:
        aggs = F.min("sent_at").alias("first_sent_at"), F.count("*").alias("n_messages")
        return versions.get_latest_messages(
            messages.articles(repartition_small_scan(records)), *aggs
        )

    stream = consumer.subscribe(spark, topic)
    return consumer.start(stream, lambda batch: latest.update(batch, compute_updates))


def _deduplicate_fetches_locally(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Deduplicate each Arrow batch, since streaming `dropDuplicates` has no map-side step."""
    for batch in batches:
        yield batch.take(np.unique(batch["fetch_id"].to_numpy(), return_index=True)[1])
