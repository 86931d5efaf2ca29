"""Queries that run a streaming job over all available input and return its output table."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsloom import schemas
from newsloom.jobs.clusters import train_pipeline, train_topic_model
from newsloom.operators import messages
from newsloom.operators.kmeans import KMeansSettings
from newsloom.operators.ml_stages import build_topic_stages
from newsloom.plans.archive import SITE, TRAINING_CATEGORY, Archive
from newsloom.sources.models import ModelStore, PipelineStore
from newsloom.sources.topics import FolderTopic
from newsloom.streaming import chains, delivery, ingest, scoring, statistics


def stream_message_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deliver each record's key and value to the sink, unchanged and exactly once."""
    archive = Archive(spark, data_dir)
    sink = archive.output("records", delivery.DELIVERED_RECORD)
    delivery.deliver_records(
        spark, archive.topic, sink, archive.consumer
    ).awaitTermination()
    return sink.read(spark).drop("sent_at")


def stream_batch_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each micro-batch's size and ten latest records to monitor a running crawl."""
    archive = Archive(spark, data_dir)
    sink = archive.output("previews", delivery.PREVIEWED_RECORD)
    delivery.preview_batches(
        spark, archive.topic, sink, archive.consumer
    ).awaitTermination()
    return sink.read(spark)


def stream_pages_to_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish an item for each successful fetch on arrival; return raw and decoded messages."""
    archive = Archive(spark, data_dir)
    topic = FolderTopic(archive.output_path("topic"))
    topic.log.create(spark)
    ingest.publish_fetches(
        spark, archive.table("crawl_pages"), topic, SITE.crawler_name, archive.consumer
    ).awaitTermination()
    fetch_id = F.col("origin").cast("bigint").alias("fetch_id")
    decoded = messages.decode(topic.read(spark))
    return decoded.select(fetch_id, "msg_value", *messages.DECODED_FIELDS)


def stream_messages_to_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store each complete message as a document with its source partition and offset."""
    archive = Archive(spark, data_dir)
    store = archive.output(
        "store", f"{schemas.POSITION_SCHEMA}, {schemas.DOCUMENT_SCHEMA}"
    )
    ingest.store_messages(
        spark, archive.topic, store, archive.quarantine, archive.consumer
    ).awaitTermination()
    return store.read(spark)


def stream_upsert_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest version of each article, handling duplicate and late messages."""
    archive = Archive(spark, data_dir)
    latest_table = ingest.latest_versions_table(archive.output_path("latest"))
    ingest.upsert_latest(
        spark, archive.topic, latest_table, archive.consumer
    ).awaitTermination()
    return latest_table.read(spark).drop(*schemas.POSITION_FIELDS)


def stream_score_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each incoming article with the latest saved model."""
    archive = Archive(spark, data_dir)
    sink = archive.output("scores", scoring.SCORED_MESSAGE)
    scoring.score_topic(
        spark, archive.topic, archive.models, sink, archive.quarantine, archive.consumer
    ).awaitTermination()
    return sink.read(spark)


def crawl_to_scored_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the end-to-end streaming pipeline: crawl items, publish to a new topic and score them."""
    archive = Archive(spark, data_dir)
    topic = FolderTopic(archive.output_path("topic"))
    sink = archive.output("scores", scoring.SCORED_ITEM)
    chains.crawl_and_score(
        archive.crawl(),
        topic,
        archive.models,
        sink,
        archive.quarantine,
        archive.consumer,
    ).awaitTermination()
    return sink.read(spark)


def train_then_score_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model on stored articles and save it, then load it to score the message stream."""
    archive = Archive(spark, data_dir)
    model_store = ModelStore(archive.output_path("model"))
    sink = archive.output("scores", scoring.EXPLAINED_MESSAGE).create(spark)
    train = partial(
        train_topic_model,
        spark,
        archive.store,
        TRAINING_CATEGORY,
        hashing=archive.hashing,
    )
    if query := scoring.train_then_score(
        spark,
        train,
        archive.topic,
        model_store,
        sink,
        archive.quarantine,
        archive.consumer,
    ):
        query.awaitTermination()
    return sink.read(spark)


def stream_score_mllib_pipeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save an MLlib pipeline, then load it to transform the message stream."""
    archive = Archive(spark, data_dir)
    pipeline_store = PipelineStore(archive.output_path("pipeline"))
    sink = archive.output("labels", scoring.LABELLED_MESSAGE).create(spark)
    stages = build_topic_stages(archive.hashing, KMeansSettings())
    if train_pipeline(spark, archive.store, TRAINING_CATEGORY, pipeline_store, stages):
        scoring.transform_topic(
            spark, archive.topic, pipeline_store, sink, archive.consumer
        ).awaitTermination()
    return sink.read(spark)


def stream_score_model_in_force(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each incoming article with the model that was active when it was sent."""
    archive = Archive(spark, data_dir)
    sink = archive.output("scores", scoring.SCORED_IN_FORCE)
    scoring.score_with_model_in_force(
        spark, archive.topic, archive.models, sink, archive.quarantine, archive.consumer
    ).awaitTermination()
    return sink.read(spark)


def stream_cluster_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track hourly article count and mean distance per cluster to monitor volume and drift."""
    archive = Archive(spark, data_dir)
    counts_table = statistics.hourly_counts_table(archive.output_path("counts"))
    statistics.count_clusters(
        spark, archive.topic, archive.models, counts_table, archive.consumer
    ).awaitTermination()
    return counts_table.read(spark)


def stream_term_idf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the topic's document frequencies and IDF without rereading old articles."""
    archive = Archive(spark, data_dir)
    frequencies_table = statistics.frequencies_table(archive.output_path("frequencies"))
    statistics.count_terms(
        spark, archive.topic, archive.stop_words, frequencies_table, archive.consumer
    ).awaitTermination()
    return statistics.compute_current_idf(spark, frequencies_table)


def stream_search_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert on each incoming article whose cosine similarity to a saved search is at least 0.8."""
    archive = Archive(spark, data_dir)
    searches = archive.read("saved_searches")
    sink = archive.output("alerts", scoring.ALERT)
    scoring.alert_on_searches(
        spark, archive.topic, searches, archive.word_model(), sink, archive.consumer
    ).awaitTermination()
    return sink.read(spark)
