"""End-to-end pipelines that combine a batch job with its downstream streaming query."""

import hashlib
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from newsloom.jobs.clusters import retrain_topic_model, train_topic_model
from newsloom.operators import messages
from newsloom.operators.crawl import Crawl
from newsloom.operators.hashing import Hashing
from newsloom.operators.kmeans import KMeansSettings
from newsloom.sources.models import ModelStore, SavedModel
from newsloom.sources.stores import Store
from newsloom.sources.tables import Table
from newsloom.sources.topics import Topic
from newsloom.streaming.consumer import Consumer
from newsloom.streaming.scoring import score_topic, score_with_model_in_force

# Backdates the initial model so that it also covers messages sent before it was trained.
MIN_TIMESTAMP = datetime(1000, 1, 1, tzinfo=UTC)


def crawl_and_score(
    crawl: Crawl,
    topic: Topic,
    models: SavedModel,
    sink: Table,
    quarantine: Table,
    consumer: Consumer,
) -> StreamingQuery:
    """Publish crawled items and score them as they arrive. A restart does not republish them."""
    spark = crawl.fetches.sparkSession
    if not consumer.has_consumed(spark):
        batch_name = f"crawl-{hashlib.sha256(consumer.checkpoint.encode()).hexdigest()}"
        topic.publish(
            messages.encode(crawl.items(), crawl.settings.crawler_name), batch_name
        )
    return score_topic(spark, topic, models, sink, quarantine, consumer)


@dataclass(frozen=True)
class ModelRollover:
    """Trains a topic model on the store and replaces it mid-stream at the cutover time `cut`.

    The retrained model also uses articles that arrived before the cutover. It scores messages sent
    at or after the cutover; earlier messages use the initial model, however late they arrive.
    """

    store: Store
    topic: Topic
    model_path: str
    cut: datetime
    category: str | None
    hashing: Hashing
    settings: KMeansSettings = KMeansSettings()

    def start(
        self, spark: SparkSession, sink: Table, quarantine: Table, consumer: Consumer
    ) -> StreamingQuery | None:
        """Start scoring, reusing any saved models. Return `None` if there is no training data."""
        initial_store, retrained_store = (
            ModelStore(self.model_path, keep_earlier=True, in_force_from=effective_from)
            for effective_from in (MIN_TIMESTAMP, self.cut)
        )
        training_args = self.hashing, self.settings
        if not initial_store.has_model_since(spark, MIN_TIMESTAMP):
            if not train_topic_model(
                spark, self.store, self.category, initial_store, *training_args
            ).model:
                return None

        def retrain_if_due(max_sent_at: datetime) -> None:
            if max_sent_at >= self.cut and not retrained_store.has_model_since(
                spark, self.cut
            ):
                source_args = self.store, self.topic, self.category
                retrain_topic_model(
                    spark,
                    *source_args,
                    retrained_store,
                    *training_args,
                    arrived_before=self.cut,
                )

        return score_with_model_in_force(
            spark, self.topic, initial_store, sink, quarantine, consumer, retrain_if_due
        )
