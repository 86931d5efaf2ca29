"""Text embeddings computed by averaging word vectors."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsloom.functions.vectors import sum_arrays
from newsloom.operators import corpus
from newsloom.operators.joins import Lookup


class WordModel:
    """A stored table, of any size, that maps each distinct `word` to a fixed-length `embedding`.

    A text's embedding is the sum of its in-vocabulary word vectors divided by its total word count,
    so out-of-vocabulary words scale it down. With no in-vocabulary words it is the zero vector.
    """

    def __init__(self, vectors: DataFrame, size: int | None = None):
        self._vectors = Lookup.stored(vectors.select("word", "embedding"), "word")
        if size is None:
            first_row = vectors.select(F.array_size("embedding")).first()
            size = first_row[0] if first_row else 0
        self.size = size

    def embed_articles(self, articles: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return `keys`, which must be unique, with `n_words`, `n_known` and `embedding`."""
        return self._embed(corpus.with_words(articles), keys, "words")

    def embed_tokens(
        self, sentences: DataFrame, key: str, token_column: str
    ) -> DataFrame:
        """Embed tokens without preprocessing, and list the in-vocabulary vectors in token order."""
        known = F.when(
            F.col("embedding").isNotNull(), F.struct("position", "embedding")
        )
        ordered = F.sort_array(F.collect_list(known))["embedding"].cast(
            "array<array<double>>"
        )
        embedded = self._embed(
            sentences, [key], token_column, ordered.alias("known_embeddings")
        )
        n_tokens = F.col("n_words").alias("n_tokens")
        return embedded.select(
            key, n_tokens, "n_known", "known_embeddings", "embedding"
        )

    def coverage(self, documents: DataFrame, group_column: str) -> DataFrame:
        """Compute the model's vocabulary coverage for each value of `group_column`.

        `n_blind` counts non-empty documents with no in-vocabulary words, which no search can find.
        """
        n_words = F.col("n_words")
        n_known = F.col("n_known")
        per_group = self.embed_articles(documents, ["doc_id", group_column]).groupBy(
            group_column
        )
        return per_group.agg(
            F.count("*").alias("n_docs"),
            F.count_if((n_words > 0) & (n_known == 0)).alias("n_blind"),
            F.sum(n_words).alias("n_words"),
            F.sum(n_known).alias("n_known"),
            F.try_divide(F.sum(n_known), F.sum(n_words)).alias("known_share"),
        )

    def _embed(
        self, df: DataFrame, keys: Sequence[str], column: str, *aggs: Column
    ) -> DataFrame:
        texts = self._vectors.rereadable(df.select(*keys, column))
        words = texts.select(
            *keys, F.posexplode_outer(column).alias("position", "word")
        )
        sums = (
            self._vectors.join(words, "left")
            .groupBy(*keys)
            .agg(
                F.count("position").cast("int").alias("n_words"),
                F.count("embedding").cast("int").alias("n_known"),
                sum_arrays("embedding", self.size).alias("embedding"),
                *aggs,
            )
        )
        mean = F.transform(
            "embedding", lambda total: total / F.greatest("n_words", F.lit(1))
        )
        return sums.withColumn("embedding", mean)
