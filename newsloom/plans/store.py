"""Queries that validate, transfer and compact documents and messages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsloom import schemas
from newsloom.jobs import store as jobs
from newsloom.operators import items, messages, profiles, versions, writers
from newsloom.plans.archive import SITE, TRAINING_CATEGORY, Archive
from newsloom.sources.category_copy import CategoryPartitionedStore
from newsloom.sources.topics import FolderTopic


def ingest_category_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ID and normalised text of each document in the training category."""
    return jobs.read_corpus(spark, Archive(spark, data_dir).store, TRAINING_CATEGORY)


def corpus_text_dump(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the training category as `(id,text)` lines and return the lines written."""
    archive = Archive(spark, data_dir)
    output_dir = archive.output_path("dump")
    jobs.dump_corpus(spark, archive.store, TRAINING_CATEGORY, output_dir)
    return spark.read.text(output_dir).toDF("line")


def validate_stored_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each stored document for completeness and list its missing fields."""
    validated = items.with_completeness(Archive(spark, data_dir).read("news_docs"))
    return validated.select("doc_id", "link", "complete", "missing")


def decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the topic's JSON values into typed items and quarantine malformed messages."""
    archive = Archive(spark, data_dir)
    accepted = jobs.accept_messages(
        messages.decode(archive.records()), archive.quarantine
    )
    return accepted.select(*schemas.POSITION_FIELDS, *messages.DECODED_FIELDS)


def quarantine_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine malformed or incomplete messages, recording the first failure reason for each."""
    archive = Archive(spark, data_dir)
    validated = messages.validate_required_fields(messages.decode(archive.records()))
    jobs.quarantine_rejected(validated, archive.quarantine)
    return archive.quarantine.read(spark)


def republish_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the store to a topic and return each message with its source ID and decoded fields."""
    archive = Archive(spark, data_dir)
    topic = FolderTopic(archive.output_path("topic"))
    jobs.republish(spark, archive.store, topic, SITE.crawler_name)
    return messages.decode(topic.read(spark)).select(
        F.col("origin").alias("doc_id"),
        "topic",
        "msg_key",
        "msg_value",
        F.sort_array(F.json_object_keys("msg_value")).alias("field_names"),
        *messages.DECODED_FIELDS,
    )


def compact_store_by_link(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a store with only the latest document per link, removing duplicates from crawling."""
    archive = Archive(spark, data_dir)
    return jobs.compact_store(
        spark, archive.store, archive.output_path("compacted")
    ).read(spark)


def upsert_articles_by_link(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the topic's latest complete article versions into a store keyed by link."""
    archive = Archive(spark, data_dir)
    target = archive.output("articles", schemas.DOCUMENT_SCHEMA)
    target.replace(versions.get_latest_documents(archive.read("news_docs")))
    merged = jobs.merge_topic(spark, archive.topic, target.path, archive.quarantine)
    return merged.read(spark).select(
        "link", "doc_id", *schemas.CONTENT_FIELDS, "action"
    )


def reconcile_store_and_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each link is in both the store and the topic with matching latest versions."""
    archive = Archive(spark, data_dir)
    return versions.reconcile(
        archive.read("news_docs"), messages.articles(archive.records())
    )


def article_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the articles and fields changed between crawls, history that compaction discards."""
    return versions.find_revised_articles(Archive(spark, data_dir).articles())


def copy_store_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a copy of the store partitioned by category and return its per-category statistics."""
    archive = Archive(spark, data_dir)
    partitioned_store = CategoryPartitionedStore(archive.output_path("by-category"))
    partitioned_store.replace(archive.read("news_docs"))
    per_category = partitioned_store.read(spark).groupBy("category")
    return per_category.agg(
        F.count("*").alias("n_docs"),
        F.sum(F.coalesce(F.array_size("article"), F.lit(0))).alias("n_entries"),
        F.min("doc_id").alias("first_doc_id"),
        F.max("doc_id").alias("last_doc_id"),
    )


def category_month_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count documents by category and publication month to help select corpora and find gaps."""
    return profiles.count_by_category_month(Archive(spark, data_dir).read("news_docs"))


def writer_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each writer's article count, co-writer count and most frequent category."""
    return writers.build_writer_profiles(Archive(spark, data_dir).read("news_docs"))
