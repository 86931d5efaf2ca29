"""Hashed TF-IDF: fixed-length article vectors, regardless of vocabulary size."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.ml.feature import ElementwiseProduct, HashingTF, Normalizer
from pyspark.ml.linalg import Vectors
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsloom.functions.expressions import explode_computed
from newsloom.functions.text import inverse_document_frequency
from newsloom.operators import corpus
from newsloom.session import create_dataframe, materialise_with_metrics

# The IDF weights of all buckets are collected and sent to every task.
MAX_BUCKETS = 2**22


@dataclass(frozen=True)
class Hashing:
    """Converts articles to term frequency vectors by feature hashing.

    With `keep_empty_tokens`, the empty tokens between adjacent separators are counted too, as
    MLlib's `Tokenizer` preserves them. They all hash to the same bucket.
    """

    stop_words: tuple[str, ...]
    n_buckets: int = 20
    keep_empty_tokens: bool = True

    def __post_init__(self) -> None:
        if not 1 <= self.n_buckets <= MAX_BUCKETS:
            raise ValueError(f"n_buckets must be between 1 and {MAX_BUCKETS}")

    @property
    def dropped_tokens(self) -> tuple[str, ...]:
        """The tokens that are not counted."""
        return self.stop_words if self.keep_empty_tokens else (*self.stop_words, "")

    def count(self, articles: DataFrame) -> DataFrame:
        """Add `counts`: a sparse vector with the number of kept tokens per MurmurHash3 bucket."""
        tokenised = corpus.with_tokens(articles, self.dropped_tokens)
        hasher = HashingTF(
            inputCol="kept", outputCol="counts", numFeatures=self.n_buckets
        )
        return hasher.transform(tokenised).drop("tokens", "kept")


def nonzero_buckets() -> Column:
    """Return the indices of the non-zero buckets in the row's `counts`."""
    return F.unwrap_udt("counts")["indices"]


def total_token_count() -> Column:
    """Return the total number of tokens in the row's `counts`."""
    values = F.unwrap_udt("counts")["values"]
    return F.aggregate(values, F.lit(0.0), lambda total, count: total + count).cast(
        "int"
    )


def bucket_idf(counts_df: DataFrame, n_buckets: int, n_docs: int) -> DataFrame:
    """Return `(bucket, n_docs, df, idf)` over `n_docs` documents, including empty buckets."""
    hits = counts_df.select(
        F.explode(nonzero_buckets()).alias("bucket"), F.lit(1).alias("hits")
    )
    all_buckets = counts_df.sparkSession.range(n_buckets, numPartitions=1)
    frequencies = (
        hits.union(all_buckets.select(F.col("id").cast("int"), F.lit(0)))
        .groupBy("bucket")
        .agg(F.lit(n_docs).cast("bigint").alias("n_docs"), F.sum("hits").alias("df"))
    )
    return frequencies.withColumn(
        "idf", inverse_document_frequency(F.col("df"), F.col("n_docs"))
    )


def fit_idf(counts_df: DataFrame, n_buckets: int, n_docs: int) -> list[float]:
    """Return the IDF weight of each bucket, ordered by bucket index."""
    return [
        row.idf for row in sorted(bucket_idf(counts_df, n_buckets, n_docs).collect())
    ]


def weigh(counts_df: DataFrame, idf: Sequence[float]) -> DataFrame:
    """Add the vectors `weighted` (counts times IDF) and `features` (L2-normalised, or zero)."""
    product = ElementwiseProduct(
        scalingVec=Vectors.dense(idf), inputCol="counts", outputCol="weighted"
    )
    return Normalizer(inputCol="weighted", outputCol="features").transform(
        product.transform(counts_df)
    )


def hashed_tfidf(articles: DataFrame, hashing: Hashing) -> DataFrame:
    """Replace `article` with the vectors from `weigh`, fitting the IDF on the same articles.

    The article rows are not shuffled.
    """
    counts_df, n_docs = materialise_with_metrics(
        hashing.count(articles).drop("article"), F.count("*")
    )
    return weigh(counts_df, fit_idf(counts_df, hashing.n_buckets, n_docs))


def bucket_collisions(
    articles: DataFrame, stop_words: Iterable[str], sizes: Sequence[int]
) -> DataFrame:
    """Report hash collisions among the distinct terms for each vector size."""
    terms = corpus.with_terms(articles, stop_words).select(
        explode_computed("terms").alias("term")
    )
    hashed = terms.distinct().select(F.array("term").alias("alone"))
    assignments = []
    for size in set(sizes):
        hasher = HashingTF(inputCol="alone", outputCol=f"in_{size}", numFeatures=size)
        hashed = hasher.transform(hashed)
        bucket = F.unwrap_udt(f"in_{size}")["indices"][0]
        assignments.append(
            F.struct(F.lit(size).alias("n_buckets"), bucket.alias("bucket"))
        )

    counts = (
        hashed.select(F.inline(F.array(*assignments)))
        .groupBy("n_buckets", "bucket")
        .count()
    )
    all_sizes = create_dataframe(
        articles.sparkSession,
        [(size, 0) for size in sizes],
        "n_buckets int, count bigint",
    )
    term_count = F.col("count")
    return (
        counts.drop("bucket")
        .union(all_sizes)
        .groupBy("n_buckets")
        .agg(
            F.sum(term_count).alias("n_terms"),
            F.count_if(term_count > 0).alias("n_used"),
            F.sum(F.when(term_count > 1, term_count).otherwise(0)).alias("n_colliding"),
            F.max(term_count).alias("max_terms"),
        )
    )
