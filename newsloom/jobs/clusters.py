"""Jobs for training, saving and applying topic models."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.ml import Estimator, Pipeline, PipelineModel, Transformer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsloom import schemas
from newsloom.functions.vectors import is_nonzero, l2_normalise
from newsloom.jobs.crawl import store_crawl
from newsloom.operators import corpus, kmeans, messages, topic_model, versions
from newsloom.operators.category_models import CategoryCorpora
from newsloom.operators.crawl import Crawl
from newsloom.operators.embeddings import WordModel
from newsloom.operators.hashing import Hashing, total_token_count
from newsloom.operators.kmeans import KMeansSettings
from newsloom.operators.topic_model import TopicModel, TrainingSet
from newsloom.session import (
    create_dataframe,
    materialise,
    materialise_with_metrics,
    repartition_small_scan,
)
from newsloom.sources.models import ModelStore, PipelineStore, SavedModel
from newsloom.sources.stores import Store
from newsloom.sources.tables import Table
from newsloom.sources.topics import Topic

SCORED_DOCUMENT = "doc_id string, model_id bigint, features array<double>, prediction int, distance double"
REFINED_CLUSTER = (
    "cluster_no int, centre array<double>, n_docs bigint, cost double, rounds int"
)


@dataclass(frozen=True)
class TrainingResult:
    """A trained model, reloaded after saving, and its labelled training corpus.

    An empty corpus produces no model and no rows, and leaves the saved model unchanged.
    """

    model: TopicModel | None
    labelled: DataFrame


def build_training_set(
    spark: SparkSession, source: Store, category: str | None, hashing: Hashing
) -> TrainingSet:
    """Build hashed TF-IDF features for a category (all if `None`), fitting IDF on its documents."""
    documents = corpus.filter_by_category(source.read(spark), category)
    articles = repartition_small_scan(
        documents.select("doc_id", "link", "title", "article")
    )
    return TrainingSet.of(articles, hashing, documents.count())


def train_topic_model(
    spark: SparkSession,
    source: Store,
    category: str | None,
    models: ModelStore,
    hashing: Hashing,
    settings: KMeansSettings = KMeansSettings(),
) -> TrainingResult:
    """Fit a model on a category, overwrite any saved model, and label the category's documents.

    Prints the schema of the labelled rows.
    """
    result = _fit_and_save(
        build_training_set(spark, source, category, hashing), models, settings
    )
    result.labelled.printSchema()
    return result


def train_pipeline(
    spark: SparkSession,
    source: Store,
    category: str | None,
    models: PipelineStore,
    stages: Sequence[Estimator | Transformer],
) -> PipelineModel | None:
    """Fit an MLlib pipeline on a category's normalised `article` texts, then save and reload it.

    `ml_stages.build_topic_stages` provides the standard stages, and callers may add their own. An
    empty corpus returns `None` and leaves the saved pipeline unchanged.
    """
    documents = corpus.filter_by_category(source.read(spark), category).select(
        "doc_id", "article"
    )
    n_docs = documents.count()
    if not n_docs:
        return None
    texts = materialise(
        corpus.normalise_articles(
            kmeans.repartition_deterministically(documents, n_docs, "doc_id")
        )
    )
    models.save_pipeline(spark, Pipeline(stages=list(stages)).fit(texts))
    return models.load_pipeline(spark)


def crawl_and_train(
    crawl: Crawl,
    store: Store,
    dropped: Table,
    category: str | None,
    models: ModelStore,
    hashing: Hashing,
    settings: KMeansSettings = KMeansSettings(),
) -> TrainingResult:
    """Store crawled pages as documents, train and save a model, and label the corpus."""
    store_crawl(crawl, store, dropped)
    return train_topic_model(
        crawl.fetches.sparkSession, store, category, models, hashing, settings
    )


def retrain_topic_model(
    spark: SparkSession,
    source: Store,
    topic: Topic,
    category: str | None,
    models: ModelStore,
    hashing: Hashing,
    settings: KMeansSettings = KMeansSettings(),
    arrived_before: datetime | None = None,
) -> TrainingResult:
    """Retrain on a category's stored documents plus its articles in `topic` not yet stored."""
    documents = source.read(spark)
    records = repartition_small_scan(topic.read(spark))
    if arrived_before:
        records = messages.split_by_arrival_time(records, arrived_before)[0]
    published = messages.articles(records)
    latest = versions.get_latest_messages(
        corpus.filter_by_category(published, category)
    )
    stored = corpus.filter_by_category(documents, category).select("doc_id", "article")
    unstored = versions.find_new_documents(latest, documents).select(*stored.columns)
    new_docs, n_new = materialise_with_metrics(unstored, F.count("*"))
    training_set = TrainingSet.of(
        repartition_small_scan(stored).union(new_docs), hashing, stored.count() + n_new
    )
    return _fit_and_save(training_set, models, settings)


def refine_topic_model(
    spark: SparkSession,
    source: Store,
    saved_model: SavedModel,
    output_store: ModelStore,
    settings: KMeansSettings = KMeansSettings(),
) -> DataFrame:
    """Warm-start k-means from the saved centres, save the model, and return cluster statistics."""
    result = topic_model.refine(
        saved_model.load(spark), repartition_small_scan(source.read(spark)), settings
    )
    output_store.save(spark, result.model)
    clusters = zip(result.model.centres, result.totals.counts, result.totals.costs)
    rows = [(i, *cluster, result.n_iterations) for i, cluster in enumerate(clusters)]
    return create_dataframe(spark, rows, REFINED_CLUSTER)


def score_store(
    spark: SparkSession, source: Store, models: SavedModel, path: str
) -> Table:
    """Score all stored documents with the saved model and overwrite the table at `path`."""
    model = models.load(spark)
    scores = Table(path, SCORED_DOCUMENT)
    columns = {
        "model_id": F.lit(model.model_id).cast("bigint"),
        "features": vector_to_array("features"),
    }
    scores.replace(
        model.score(repartition_small_scan(source.read(spark))).withColumns(columns)
    )
    return scores


def score_texts(
    texts: DataFrame,
    models: SavedModel,
    id_column: str,
    text_column: str,
    *extra_columns: str
) -> DataFrame:
    """Score external texts, returning ID, `extra_columns`, `n_kept`, `prediction`, `distance`."""
    inputs = repartition_small_scan(
        texts.select(id_column, text_column, *extra_columns)
    )
    scored = models.load(texts.sparkSession).score(
        corpus.as_articles(inputs, text_column)
    )
    return scored.select(
        id_column,
        *extra_columns,
        total_token_count().alias("n_kept"),
        "prediction",
        "distance"
    )


def train_category_models(
    spark: SparkSession,
    source: Store,
    path: str,
    hashing: Hashing,
    settings: KMeansSettings,
) -> DataFrame:
    """Fit one model per category, save them to the table at `path`, and label the documents."""
    corpora = CategoryCorpora(repartition_small_scan(source.read(spark)), hashing)
    models = Table(path, schemas.CATEGORY_MODEL_SCHEMA)
    models.replace(corpora.fit(settings))
    return corpora.label(models.read(spark))


def cluster_by_embedding(
    spark: SparkSession, source: Store, word_model: WordModel, settings: KMeansSettings
) -> DataFrame:
    """Run k-means on L2-normalised mean word vectors; return `(doc_id, features, prediction)`."""
    documents = source.read(spark)
    embedded = word_model.embed_articles(
        repartition_small_scan(documents), ["doc_id"]
    ).filter(is_nonzero("embedding"))
    features = array_to_vector(l2_normalise(F.col("embedding"))).alias("features")
    points = kmeans.repartition_deterministically(
        embedded.select("doc_id", features), documents.count(), "doc_id"
    )
    points, n_points = materialise_with_metrics(points, F.count("*"))
    centres = kmeans.fit_centres(points, settings) if n_points else []
    return _assign_clusters(points, centres).select("doc_id", "features", "prediction")


def _fit_and_save(
    training_set: TrainingSet, models: ModelStore, settings: KMeansSettings
) -> TrainingResult:
    spark = training_set.points.sparkSession
    model = training_set.fit(settings)
    if model is None:
        return TrainingResult(None, _assign_clusters(training_set.points, []))
    models.save(spark, model)
    saved_model = models.load(spark)
    return TrainingResult(
        saved_model, _assign_clusters(training_set.points, saved_model.centres)
    )


def _assign_clusters(points: DataFrame, centres: kmeans.Centres) -> DataFrame:
    return kmeans.assign(points, centres).withColumn(
        "features", vector_to_array("features")
    )
