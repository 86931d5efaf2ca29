"""Queries that fit topic models and the category classifier."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsloom import schemas
from newsloom.functions.expressions import has_text
from newsloom.jobs import clusters as jobs
from newsloom.operators import corpus, hashing, messages, versions
from newsloom.operators.classify import CategoryClassifier, accuracy_report
from newsloom.operators.cluster_quality import compare_cluster_counts
from newsloom.operators.joins import lookup_join
from newsloom.operators.kmeans import KMeansSettings
from newsloom.operators.ml_stages import build_topic_stages
from newsloom.plans.archive import TRAINING_CATEGORY, Archive
from newsloom.session import create_dataframe
from newsloom.sources.models import ModelStore, PipelineStore

CLUSTER_COUNTS_TO_TRY = (2, 5, 10, 20, 40)
# Use multiple starts because a poor initialisation can increase the k-means cost by 25%.
BEST_OF_THREE = KMeansSettings(n_starts=3)


def train_article_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a ten-topic model on the training category; return the labelled articles."""
    archive = Archive(spark, data_dir)
    model_store = ModelStore(archive.output_path("model"))
    result = jobs.train_topic_model(
        spark, archive.store, TRAINING_CATEGORY, model_store, archive.hashing
    )
    return result.labelled.select("doc_id", "features", "prediction")


def train_mllib_pipeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the topic model as a portable MLlib pipeline; label all stored articles."""
    archive = Archive(spark, data_dir)
    pipeline_store = PipelineStore(archive.output_path("pipeline"))
    stages = build_topic_stages(archive.hashing, KMeansSettings())
    model = jobs.train_pipeline(
        spark, archive.store, TRAINING_CATEGORY, pipeline_store, stages
    )
    if model is None:
        return create_dataframe(
            spark, [], "doc_id string, category string, prediction int"
        )
    labelled = model.transform(corpus.normalise_articles(archive.articles()))
    return labelled.select("doc_id", "category", "prediction")


def crawl_to_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest fetched pages into the store, train and save a model, and return labelled articles."""
    archive = Archive(spark, data_dir)
    store = archive.output("store", schemas.DOCUMENT_SCHEMA)
    model_store = ModelStore(archive.output_path("model"))
    result = jobs.crawl_and_train(
        archive.crawl(),
        store,
        archive.dropped,
        TRAINING_CATEGORY,
        model_store,
        archive.hashing,
    )
    return result.labelled.select("link", "title", "features", "prediction")


def cluster_whole_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster all stored articles into 50 topics using terms hashed into 4096 buckets."""
    archive = Archive(spark, data_dir)
    model_store = ModelStore(archive.output_path("model"))
    vectoriser = hashing.Hashing(
        archive.stop_words, n_buckets=4096, keep_empty_tokens=False
    )
    result = jobs.train_topic_model(
        spark, archive.store, None, model_store, vectoriser, KMeansSettings(k=50)
    )
    n_buckets_used = F.array_size(hashing.nonzero_buckets()).alias("n_buckets_used")
    return result.labelled.select("doc_id", n_buckets_used, "prediction")


def retrain_and_replace_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain on stored and newly sent articles, replace the active model and return a summary."""
    archive = Archive(spark, data_dir)
    model_store = ModelStore(archive.output_path("model"))
    model_store.table.replace(archive.models.newest(spark, 1))
    result = jobs.retrain_topic_model(
        spark,
        archive.store,
        archive.topic,
        TRAINING_CATEGORY,
        model_store,
        archive.hashing,
    )
    rows = []
    if model := result.model:
        n_docs, cost = result.labelled.agg(F.count("*"), F.sum("distance")).first()
        rows.append((n_docs, model.idf, model.centres, cost))
    schema = (
        "n_docs bigint, idf array<double>, centres array<array<double>>, cost double"
    )
    return create_dataframe(spark, rows, schema)


def refine_saved_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit the saved centroids on the whole store, preserving cluster IDs, and save the model."""
    archive = Archive(spark, data_dir)
    refined_model_store = ModelStore(archive.output_path("model"))
    return jobs.refine_topic_model(
        spark, archive.store, archive.models, refined_model_store
    )


def choose_cluster_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare cost and silhouette across values of k on the training category; flag the best."""
    archive = Archive(spark, data_dir)
    training_set = jobs.build_training_set(
        spark, archive.store, TRAINING_CATEGORY, archive.hashing
    )
    return compare_cluster_counts(training_set, CLUSTER_COUNTS_TO_TRY, BEST_OF_THREE)


def clusters_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a ten-topic model per category; return the labelled articles."""
    archive = Archive(spark, data_dir)
    path = archive.output_path("models")
    return jobs.train_category_models(
        spark, archive.store, path, archive.hashing, BEST_OF_THREE
    )


def cluster_article_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group articles into ten clusters using mean word vectors instead of hashed term counts."""
    archive = Archive(spark, data_dir)
    return jobs.cluster_by_embedding(
        spark, archive.store, archive.word_model(), BEST_OF_THREE
    )


def classify_new_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a category for each incoming article not yet stored to detect miscategorisation."""
    archive = Archive(spark, data_dir)
    keys = [*schemas.POSITION_FIELDS, "link", "category"]
    incoming = (
        messages.articles(archive.records())
        .filter(has_text("link"))
        .select(*keys, "article")
    )
    new_articles = lookup_join(
        incoming, versions.get_stored_links(archive.read("news_docs")), "link", "anti"
    )
    return CategoryClassifier(archive.articles(), archive.stop_words).suggest(
        new_articles, keys
    )


def classifier_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report classifier accuracy per category on articles not seen during training."""
    return accuracy_report(classify_new_articles(spark, data_dir))
