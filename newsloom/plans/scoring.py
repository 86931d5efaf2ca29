"""Queries that apply the latest saved topic model and report on its clusters."""

from pyspark.sql import DataFrame, SparkSession

from newsloom.jobs.clusters import score_store, score_texts
from newsloom.operators import cluster_reports
from newsloom.operators.cluster_quality import evaluate
from newsloom.operators.tfidf import TermIndex
from newsloom.operators.topic_model import TopicModel
from newsloom.plans.archive import Archive
from newsloom.session import materialise


def score_stored_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each stored article's features, assigned cluster and distance to the centroid."""
    archive = Archive(spark, data_dir)
    scores = score_store(
        spark, archive.store, archive.models, archive.output_path("scores")
    )
    return scores.read(spark)


def score_plain_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score external plain-text documents with the news topic model."""
    archive = Archive(spark, data_dir)
    return score_texts(
        archive.read("documents"), archive.models, "doc_id", "text", "lang"
    )


def cluster_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each cluster's size, cost and mean silhouette score on the stored articles."""
    archive = Archive(spark, data_dir)
    model = archive.models.load(spark)
    features = materialise(model.features(archive.articles()).select("features"))
    return evaluate(features, [model.centres]).drop("clustering_no")


def cluster_top_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cluster's top ten terms by TF-IDF, since hash buckets are not interpretable."""
    archive = Archive(spark, data_dir)
    scored = _score_archive_articles(archive, archive.models.load(spark)).select(
        "doc_id", "cluster_no", "article"
    )
    return TermIndex(scored, archive.stop_words).group_keywords("cluster_no", 10)


def cluster_exemplars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three articles closest to each cluster's centroid."""
    archive = Archive(spark, data_dir)
    return cluster_reports.exemplars(
        _score_archive_articles(archive, archive.models.load(spark)), 3
    )


def cluster_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return roughly the 1% farthest from each centroid: likely extraction errors or new topics."""
    archive = Archive(spark, data_dir)
    return cluster_reports.outliers(
        _score_archive_articles(archive, archive.models.load(spark)), quantile=0.99
    )


def cluster_category_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate the model's clusters against the site's categories."""
    archive = Archive(spark, data_dir)
    return cluster_reports.category_distribution(
        _score_archive_articles(archive, archive.models.load(spark))
    )


def cluster_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each cluster's article share by publication month and its month-over-month change."""
    archive = Archive(spark, data_dir)
    model = archive.models.load(spark)
    return cluster_reports.monthly_cluster_trend(
        _score_archive_articles(archive, model), len(model.centres)
    )


def model_assignment_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare assignments under the previous and latest models to map old cluster IDs to new."""
    archive = Archive(spark, data_dir)
    latest_models = archive.models.load_newest(spark, 2)
    return cluster_reports.cluster_transitions(
        archive.articles(), latest_models[-1], latest_models[0]
    )


def _score_archive_articles(archive: Archive, model: TopicModel) -> DataFrame:
    return model.score(archive.articles()).withColumnRenamed("prediction", "cluster_no")
