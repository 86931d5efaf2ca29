"""Text queries over stored articles: tokenisation, hashed and exact TF-IDF, and profiling."""

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsloom.operators import corpus, hashing, profiles, tfidf, vocabulary
from newsloom.operators.joins import lookup_join
from newsloom.plans.archive import TRAINING_CATEGORY, Archive
from newsloom.session import repartition_small_scan

BUCKET_COUNTS_TO_TRY = (20, 1024, 4096, 65536, 262144)


def article_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each article's topic model tokens before and after stop word removal."""
    archive = Archive(spark, data_dir)
    tokenised = corpus.with_tokens(archive.articles(), archive.stop_words)
    return tokenised.select("doc_id", "tokens", "kept")


def hashed_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each article's tokens in 20 hash buckets, excluding stop words."""
    archive = Archive(spark, data_dir)
    return archive.hashing.count(archive.articles()).select(
        "doc_id",
        vector_to_array("counts").cast("array<int>").alias("counts"),
        hashing.total_token_count().alias("n_kept"),
    )


def bucket_idf(spark: SparkSession, data_dir: str) -> DataFrame:
    """The document frequency and IDF of each hash bucket in the training category."""
    archive = Archive(spark, data_dir)
    documents = corpus.filter_by_category(archive.read("news_docs"), TRAINING_CATEGORY)
    term_counts = archive.hashing.count(repartition_small_scan(documents))
    return hashing.bucket_idf(term_counts, archive.hashing.n_buckets, documents.count())


def hashed_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute raw and L2-normalised hashed TF-IDF vectors for the training category."""
    archive = Archive(spark, data_dir)
    documents = corpus.filter_by_category(archive.read("news_docs"), TRAINING_CATEGORY)
    vectors = hashing.hashed_tfidf(
        repartition_small_scan(documents.select("doc_id", "article")), archive.hashing
    )
    array_cols = [
        vector_to_array(name).alias(name) for name in ("weighted", "features")
    ]
    return vectors.select("doc_id", *array_cols)


def bucket_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure hash collisions at several vector sizes to help choose the bucket count."""
    archive = Archive(spark, data_dir)
    return hashing.bucket_collisions(
        archive.articles(), archive.stop_words, BUCKET_COUNTS_TO_TRY
    )


def vocabulary_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the store's vocabulary with word counts, indexed by descending frequency."""
    return vocabulary.build_vocabulary(Archive(spark, data_dir).articles(), min_count=0)


def context_word_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute PMI for frequent word pairs at most five words apart in the training category."""
    documents = corpus.filter_by_category(
        Archive(spark, data_dir).read("news_docs"), TRAINING_CATEGORY
    )
    return vocabulary.compute_context_pmi(
        repartition_small_scan(documents), window=5, min_pairs=5
    )


def term_idf(spark: SparkSession, data_dir: str) -> DataFrame:
    """The document frequency and IDF of every term of the store."""
    archive = Archive(spark, data_dir)
    documents = archive.read("news_docs")
    return tfidf.compute_term_idf(
        repartition_small_scan(documents), archive.stop_words, documents.count()
    )


def tfidf_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute term frequency, TF-IDF and L2-normalised weight per article and term."""
    weights = _build_term_index(Archive(spark, data_dir)).weights()
    return weights.select("doc_id", "term", "tf", "tfidf", "weight")


def article_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five terms per article by TF-IDF."""
    return _build_term_index(Archive(spark, data_dir)).document_keywords(5)


def category_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten terms per category by mean normalised TF-IDF weight."""
    archive = Archive(spark, data_dir)
    category = F.nullif("category", F.lit("")).alias("category")
    articles = archive.articles().select("doc_id", "article", category)
    return tfidf.TermIndex(articles, archive.stop_words).group_keywords("category", 10)


def month_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten trending terms per publication month, relative to their baseline rate."""
    archive = Archive(spark, data_dir)
    return profiles.find_monthly_trending_terms(
        archive.read("news_docs"), archive.stop_words, 10
    )


def search_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten articles per saved search by TF-IDF cosine similarity."""
    archive = Archive(spark, data_dir)
    hits = _build_term_index(archive).search(archive.read("saved_searches"), 10)
    results = lookup_join(
        archive.read("news_docs").select("doc_id", "title"), hits, "doc_id"
    )
    return results.select("search_id", "place", "doc_id", "title", "score")


def approx_vocabulary_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct term and link counts, per category and overall, for model sizing."""
    archive = Archive(spark, data_dir)
    return profiles.estimate_vocabulary_sizes(archive.articles(), archive.stop_words)


def approx_frequent_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stop word candidates: terms that account for at least 0.1% of all occurrences."""
    archive = Archive(spark, data_dir)
    return profiles.find_frequent_terms(
        archive.articles(), archive.stop_words, one_in=1_000
    )


def approx_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate article length quantiles per category to detect empty or oversized extractions."""
    return profiles.compute_length_quantiles(Archive(spark, data_dir).articles())


def _build_term_index(archive: Archive) -> tfidf.TermIndex:
    return tfidf.TermIndex(
        archive.articles().select("doc_id", "article"), archive.stop_words
    )
