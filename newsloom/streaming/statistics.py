"""Streaming aggregations over the topic. No watermark is set, so late data is never dropped."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from newsloom.functions.text import inverse_document_frequency
from newsloom.operators import corpus, messages
from newsloom.operators.ranking import get_latest_per_key
from newsloom.session import repartition_small_scan
from newsloom.sources.models import SavedModel
from newsloom.sources.tables import Table
from newsloom.sources.topics import Topic
from newsloom.streaming.consumer import Consumer
from newsloom.streaming.running_table import IncrementalAggregateTable

HOURLY_COUNT_SCHEMA = (
    "hour_start timestamp, cluster_no int, n_messages bigint, mean_distance double"
)
# Real terms are never empty, so the empty term is added to every document: its frequency is N.
_DOC_COUNT_SENTINEL = ""


def hourly_counts_table(path: str) -> IncrementalAggregateTable:
    """Return the table of message count and mean centroid distance by UTC hour sent and cluster."""

    def get_latest_counts(counts: DataFrame) -> DataFrame:
        return get_latest_per_key(counts, ["hour_start", "cluster_no"], ["n_messages"])

    return IncrementalAggregateTable(
        Table(path, HOURLY_COUNT_SCHEMA), get_latest_counts
    )


def count_clusters(
    spark: SparkSession,
    topic: Topic,
    models: SavedModel,
    counts: IncrementalAggregateTable,
    consumer: Consumer,
) -> StreamingQuery:
    """Maintain an `hourly_counts_table` using the saved model, to monitor volume and drift."""
    scored = models.load(spark).score(
        messages.articles(consumer.subscribe(spark, topic))
    )
    hourly_counts = (
        scored.groupBy(
            F.window("sent_at", "1 hour"), F.col("prediction").alias("cluster_no")
        )
        .agg(F.count("*").alias("n_messages"), F.avg("distance").alias("mean_distance"))
        .withColumn("hour_start", F.col("window.start"))
    )
    return consumer.start(
        hourly_counts,
        lambda batch: counts.update(batch, lambda updates: updates),
        "update",
    )


def frequencies_table(path: str) -> IncrementalAggregateTable:
    """Return the table of document frequency per term, which `compute_current_idf` reads."""

    def sum_frequencies(counts: DataFrame) -> DataFrame:
        return counts.groupBy("term").agg(F.sum("df").alias("df"))

    return IncrementalAggregateTable(
        Table(path, "term string, df bigint"), sum_frequencies
    )


def count_terms(
    spark: SparkSession,
    topic: Topic,
    stop_words: tuple[str, ...],
    frequencies: IncrementalAggregateTable,
    consumer: Consumer,
) -> StreamingQuery:
    """Maintain a `frequencies_table`, which keeps the vocabulary out of the state store."""

    def count_batch_terms(records: DataFrame) -> DataFrame:
        articles = corpus.with_terms(
            messages.articles(repartition_small_scan(records)), stop_words
        )
        term = F.explode(
            F.array_append(F.array_distinct("terms"), _DOC_COUNT_SENTINEL)
        ).alias("term")
        return articles.select(term).groupBy("term").agg(F.count("*").alias("df"))

    stream = consumer.subscribe(spark, topic)
    return consumer.start(
        stream, lambda batch: frequencies.update(batch, count_batch_terms)
    )


def compute_current_idf(
    spark: SparkSession, frequencies: IncrementalAggregateTable
) -> DataFrame:
    """Return `(term, df, n_docs, idf)` over all messages processed so far."""
    counts = frequencies.read(spark)
    is_sentinel = F.col("term") == _DOC_COUNT_SENTINEL
    sentinel_row = counts.filter(is_sentinel).first()
    terms = counts.filter(~is_sentinel).withColumn(
        "n_docs", F.lit(sentinel_row and sentinel_row.df).cast("bigint")
    )
    return terms.withColumn(
        "idf", inverse_document_frequency(F.col("df"), F.col("n_docs"))
    )
