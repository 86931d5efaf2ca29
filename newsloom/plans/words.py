"""Queries that train word vectors or use saved vectors for semantic similarity search."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsloom.functions.skip_gram import Word2VecSettings
from newsloom.jobs import words as jobs
from newsloom.operators import similarity, vocabulary
from newsloom.operators.joins import lookup_join
from newsloom.plans.archive import TRAINING_CATEGORY, Archive


def train_word_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train 3-dimensional word vectors on the training category with no minimum word count."""
    return jobs.train_words(spark, Archive(spark, data_dir).store, TRAINING_CATEGORY)


def train_and_find_synonyms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit word vectors on the training category; find the five nearest words per query word."""
    archive = Archive(spark, data_dir)
    return jobs.find_synonyms(
        spark, archive.store, TRAINING_CATEGORY, archive.read("word_queries")
    )


def train_and_embed_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit word vectors on the training category and embed the tokenised phrases."""
    archive = Archive(spark, data_dir)
    phrases = archive.read("token_phrases")
    return jobs.embed_phrases(spark, archive.store, TRAINING_CATEGORY, phrases)


def train_archive_word_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save 100-dimensional vectors for words seen at least five times in the store."""
    archive = Archive(spark, data_dir)
    path = archive.output_path("vectors")
    settings = Word2VecSettings(size=100, min_count=5)
    vectors = jobs.train_and_save(spark, archive.store, None, path, settings).read(
        spark
    )
    return vectors.select(
        "word", "n_occurrences", F.col("embedding").cast("array<double>")
    )


def nearest_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most similar words in the saved model for each query word."""
    archive = Archive(spark, data_dir)
    vectors = archive.read("word_vectors")
    queries = archive.read("word_queries")
    return similarity.answer_word_queries(vectors, queries, 5)


def vocabulary_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a thesaurus of the five nearest neighbours of each word in the saved model."""
    return similarity.build_thesaurus(Archive(spark, data_dir).read("word_vectors"), 5)


def article_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embed each stored article as the mean of its word vectors."""
    archive = Archive(spark, data_dir)
    return archive.word_model().embed_articles(archive.articles(), ["doc_id"])


def word_model_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the saved model's vocabulary coverage per category to help decide when to retrain."""
    archive = Archive(spark, data_dir)
    return archive.word_model().coverage(archive.articles(), "category")


def unknown_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find out-of-vocabulary words seen at least five times, which retraining would add."""
    archive = Archive(spark, data_dir)
    return vocabulary.find_out_of_vocabulary_words(
        archive.articles(), archive.read("word_vectors"), min_count=5
    )


def related_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find up to five approximate nearest neighbours of each article, excluding itself."""
    archive = Archive(spark, data_dir)
    return similarity.find_related_articles(archive.articles(), archive.word_model(), 5)


def semantic_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five articles per saved search by embedding cosine similarity."""
    archive = Archive(spark, data_dir)
    searches = archive.read("saved_searches")
    hits = similarity.semantic_search(
        archive.articles(), searches, archive.word_model(), 5
    )
    results = lookup_join(
        archive.read("news_docs").select("doc_id", "title"), hits, "doc_id"
    )
    return results.select("search_id", "place", "doc_id", "title", "similarity")
