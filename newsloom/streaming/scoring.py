"""Streaming queries that apply saved models to articles consumed from the topic."""

from collections.abc import Callable, Iterable
from datetime import datetime
from functools import reduce
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from newsloom import schemas
from newsloom.functions.dates import micros_to_datetime
from newsloom.functions.ids import link_id
from newsloom.jobs.clusters import TrainingResult
from newsloom.operators import corpus, messages, similarity
from newsloom.operators.embeddings import WordModel
from newsloom.operators.topic_model import TopicModel
from newsloom.session import materialise, repartition_small_scan
from newsloom.sources.models import ModelStore, PipelineStore, SavedModel, ModelSpan
from newsloom.sources.tables import Table
from newsloom.sources.topics import Topic
from newsloom.streaming.consumer import MicroBatch, Consumer, cached

SCORED_MESSAGE = f"{schemas.POSITION_SCHEMA}, doc_id string, link string, prediction int, distance double"
EXPLAINED_MESSAGE = (
    f"{schemas.POSITION_SCHEMA}, link string, features array<double>, prediction int, "
    "centre array<double>"
)
LABELLED_MESSAGE = f"{schemas.POSITION_SCHEMA}, link string, prediction int"
SCORED_IN_FORCE = (
    f"{schemas.POSITION_SCHEMA}, model_id bigint, prediction int, distance double"
)
EXPLAINED_IN_FORCE = (
    f"{schemas.POSITION_SCHEMA}, model_id bigint, features array<double>, prediction int, "
    "centre array<double>"
)
SCORED_ITEM = (
    "doc_id string, link string, category string, title string, model_id bigint, prediction int, "
    "distance double"
)
ALERT = f"{schemas.POSITION_SCHEMA}, search_id bigint, link string, title string, similarity double"
# Batches that span more models are scored and materialised in chunks to limit query plan size.
MODELS_PER_PLAN = 16


def score_topic(
    spark: SparkSession,
    topic: Topic,
    models: SavedModel,
    sink: Table,
    quarantine: Table,
    consumer: Consumer,
) -> StreamingQuery:
    """Score incoming articles with the model loaded at startup and quarantine invalid messages.

    The `sink` schema, e.g. `SCORED_MESSAGE` or `EXPLAINED_MESSAGE`, determines the output columns.
    """
    model = models.load(spark)
    sink.create(spark)
    quarantine.create(spark)

    def process_batch(batch: MicroBatch) -> None:
        with cached(messages.decode(repartition_small_scan(batch.rows))) as decoded_df:
            id_columns = {"doc_id": link_id(), "model_id": F.lit(model.model_id)}
            sink.append(
                model.explain(messages.filter_accepted(decoded_df)).withColumns(
                    id_columns
                ),
                batch.name,
            )
            quarantine.append(messages.filter_rejected(decoded_df), batch.name)

    return consumer.start(consumer.subscribe(spark, topic), process_batch)


def train_then_score(
    spark: SparkSession,
    train: Callable[[ModelStore], TrainingResult],
    topic: Topic,
    models: ModelStore,
    sink: Table,
    quarantine: Table,
    consumer: Consumer,
) -> StreamingQuery | None:
    """Call `train` to save a model, then run `score_topic`; return `None` without training data.

    Training is skipped on restart so that all rows in `sink` are scored by the same model.
    """
    if consumer.has_consumed(spark) or train(models).model:
        return score_topic(spark, topic, models, sink, quarantine, consumer)
    return None


def transform_topic(
    spark: SparkSession,
    topic: Topic,
    models: PipelineStore,
    sink: Table,
    consumer: Consumer,
) -> StreamingQuery:
    """Apply an arbitrary saved MLlib pipeline to the normalised text of each incoming article.

    The `sink` schema selects from the message fields and the columns added by the pipeline stages.
    """
    sink.create(spark)
    normalised_df = corpus.normalise_articles(
        messages.articles(consumer.subscribe(spark, topic))
    )
    transformed_df = (
        models.load_pipeline(spark)
        .transform(normalised_df)
        .to(schemas.to_struct_type(sink.schema))
    )
    return consumer.start(
        transformed_df, lambda batch: sink.append(batch.rows, batch.name)
    )


def score_with_model_in_force(
    spark: SparkSession,
    topic: Topic,
    models: ModelStore,
    sink: Table,
    quarantine: Table,
    consumer: Consumer,
    prepare: Callable[[datetime], None] | None = None,
) -> StreamingQuery:
    """Score articles like `score_topic`, using the model active at each message's `sent_at`.

    Each batch re-reads the model store and loads the models covering its time range, so retraining
    jobs should retain earlier versions. Messages that predate every model get a null prediction.
    `prepare` is called with each batch's latest `sent_at` before scoring and may save a model for it.
    """
    sink.create(spark)
    quarantine.create(spark)

    def score_spans(articles_df: DataFrame, spans: Iterable[ModelSpan]) -> DataFrame:
        scored_dfs = (
            _score_model_span(articles_df, *span).to(
                schemas.to_struct_type(sink.schema)
            )
            for span in spans
        )
        return reduce(DataFrame.union, scored_dfs)

    def process_batch(batch: MicroBatch) -> None:
        with cached(messages.decode(repartition_small_scan(batch.rows))) as decoded_df:
            derived_columns = {"at": F.unix_micros("sent_at"), "doc_id": link_id()}
            articles_df = messages.filter_accepted(decoded_df).withColumns(
                derived_columns
            )
            min_sent_micros, max_sent_micros = articles_df.agg(
                F.min("at"), F.max("at")
            ).first()
            if min_sent_micros is not None:
                if prepare:
                    prepare(micros_to_datetime(max_sent_micros))
                spans = models.in_force(
                    articles_df.sparkSession, min_sent_micros, max_sent_micros
                )
                chunk_dfs = (
                    score_spans(articles_df, span_chunk)
                    for span_chunk in batched(spans, MODELS_PER_PLAN)
                )
                latest_chunk_df = next(chunk_dfs)
                sink.append(
                    reduce(
                        DataFrame.union, map(materialise, chunk_dfs), latest_chunk_df
                    ),
                    batch.name,
                )
            quarantine.append(messages.filter_rejected(decoded_df), batch.name)

    return consumer.start(consumer.subscribe(spark, topic), process_batch)


def alert_on_searches(
    spark: SparkSession,
    topic: Topic,
    searches: DataFrame,
    words: WordModel,
    sink: Table,
    consumer: Consumer,
    min_similarity: float = 0.8,
) -> StreamingQuery:
    """Append an alert whenever an incoming article is semantically similar to a saved search."""
    sink.create(spark)
    search_embeddings = similarity.embed_searches(searches, words)
    key_columns = [*schemas.POSITION_FIELDS, "link", "title"]

    def process_batch(batch: MicroBatch) -> None:
        articles_df = messages.articles(repartition_small_scan(batch.rows))
        alerts_df = similarity.match_saved_searches(
            articles_df, key_columns, search_embeddings, words, min_similarity
        )
        sink.append(alerts_df, batch.name)

    return consumer.start(consumer.subscribe(spark, topic), process_batch)


def _score_model_span(
    articles_df: DataFrame, model: TopicModel | None, first: int, last: int
) -> DataFrame:
    span_df = articles_df.filter(F.col("at").between(first, last))
    if model is None:
        score_columns = "model_id", "features", "prediction", "distance", "centre"
        return span_df.withColumns(dict.fromkeys(score_columns, F.lit(None)))
    return model.explain(span_df).withColumn("model_id", F.lit(model.model_id))
