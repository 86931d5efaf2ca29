"""Distributed skip-gram training for corpora and vocabularies of any size.

MLlib's `Word2Vec` keeps the vocabulary and all vectors on the driver and broadcasts them to every
task. Here the model is a DataFrame, and articles are hash-partitioned into shards of bounded size.
Each epoch joins every shard to the vectors of its own words, trains them in one pass over the
shard, and averages each word's vectors across the shards that contain it.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsloom.functions.skip_gram import Word2VecSettings, descend
from newsloom.functions.vectors import as_matrix, as_rows, sum_arrays
from newsloom.operators import corpus
from newsloom.operators.joins import Lookup
from newsloom.session import (
    materialise,
    materialise_with_metrics,
    get_shuffle_partitions,
)

# A shard must fit in task memory. The shard count depends only on the corpus, so the trained
# vectors are independent of the cluster configuration.
MAX_SHARD_WORDS = 2_000_000
MIN_SHARDS = 4
# Quantisation step: trained weights are rounded to multiples of it so sums are order-independent.
_GRAIN = 2.0**-20

_SHARD_RESULT = "word string, n_occurrences bigint, total array<double>"


def train_word_vectors(articles: DataFrame, settings: Word2VecSettings) -> DataFrame:
    """Train word vectors and return `(word, n_occurrences, embedding)`.

    Words that occur fewer than `settings.min_count` times are excluded.

    `articles` must have a unique `doc_id` and an `article` column. Each article is processed in
    full exactly `n_epochs` times, and context windows never cross article boundaries. Sharding by
    `doc_id` spreads duplicate texts across shards. To limit skew, vectors for hot words are
    broadcast, and each task emits a single row per word.
    """
    texts, n_shards = shard_articles(articles, settings.seed)
    word_col = F.explode(F.split("text", " ")).alias("word")
    shard_word_counts = materialise(
        texts.select("shard", word_col).groupBy("shard", "word").count()
    )
    word_counts = shard_word_counts.groupBy("word").agg(
        F.sum("count").alias("n_occurrences")
    )
    model = word_counts.filter(F.col("n_occurrences") >= settings.min_count)
    model = model.withColumn("embedding", _init_vectors(settings))

    n_tasks = min(n_shards, get_shuffle_partitions(articles.sparkSession))
    for epoch in range(settings.n_epochs):
        words = (
            _build_sized_lookup(model)
            .join(shard_word_counts)
            .select("shard", "word", "embedding")
        )
        model = train_epoch(texts, words, epoch, n_tasks, settings)
    return materialise(
        model.withColumn("embedding", F.col("embedding").cast("array<double>"))
    )


def shard_articles(articles: DataFrame, seed: int) -> tuple[DataFrame, int]:
    """Return materialised `(shard, text)` rows of space-separated words, and the shard count."""
    tokenised = corpus.with_words(articles).select(
        F.xxhash64("doc_id", F.lit(seed)).alias("draw"),
        F.array_join("words", " ").alias("text"),
        F.array_size("words").alias("n_words"),
    )
    texts, n_words = materialise_with_metrics(tokenised, F.sum("n_words"))
    n_shards = max(MIN_SHARDS, math.ceil((n_words or 0) / MAX_SHARD_WORDS))
    shard = F.pmod("draw", F.lit(n_shards)).cast("int").alias("shard")
    return texts.filter(F.col("n_words") > 0).select(shard, "text"), n_shards


def train_epoch(
    texts: DataFrame,
    words: DataFrame,
    epoch: int,
    n_tasks: int,
    settings: Word2VecSettings,
) -> DataFrame:
    """Train one epoch and return the model. Context vectors are kept in all but the last epoch."""
    output_dim = settings.size * (1 if epoch == settings.n_epochs - 1 else 2)

    def train_shard(shard_texts: pa.Table, shard_words: pa.Table) -> pa.Table:
        return _train_shard(shard_texts, shard_words, epoch, output_dim, settings)

    # Both inputs share lineage, so assign new attribute IDs to avoid ambiguous column references.
    inputs = texts, words.toDF(*words.columns)
    left, right = (
        df.repartitionById(n_tasks, "shard").groupBy("shard") for df in inputs
    )
    trained = left.cogroup(right).applyInArrow(train_shard, _SHARD_RESULT)
    totals = trained.groupBy("word").agg(
        F.sum("n_occurrences"), sum_arrays("total", output_dim)
    )
    mean = F.transform(
        "total", lambda total: (total / F.col("n_occurrences")).cast("float")
    )
    return totals.toDF(*trained.columns).select(
        "word", "n_occurrences", mean.alias("embedding")
    )


def _init_vectors(settings: Word2VecSettings) -> Column:
    """Return small pseudo-random initial weights determined only by the word and seed."""
    scale = 0.17 / math.sqrt(settings.size) / 2**63
    return F.transform(
        F.sequence(F.lit(1), F.lit(2 * settings.size)),
        lambda i: (F.xxhash64("word", F.lit(settings.seed), i) * scale).cast("float"),
    )


def _build_sized_lookup(model: DataFrame) -> Lookup:
    row_bytes = F.octet_length("word") + 4 * F.array_size("embedding") + 64
    table, n_bytes = materialise_with_metrics(model, F.sum(row_bytes))
    return Lookup(table, "word", n_bytes or 0, uses="n_occurrences")


def _train_shard(
    texts: pa.Table,
    words: pa.Table,
    epoch: int,
    output_dim: int,
    settings: Word2VecSettings,
) -> pa.Table:
    """Train one shard and return each word's count in the shard and its count-weighted vector.

    Vectors are truncated to the first `output_dim` components.
    """
    if not len(words):
        return pa.table({})
    words = words.sort_by("word")
    tokens = pc.split_pattern(texts["text"].sort(), " ")
    word_indices = pc.index_in(pc.list_flatten(tokens), words["word"])
    doc_indices = (
        pc.list_parent_indices(tokens).filter(word_indices.is_valid()).to_numpy()
    )
    word_indices = word_indices.drop_null().to_numpy()

    rng = np.random.default_rng(
        [settings.seed % 2**64, epoch, texts["shard"][0].as_py()]
    )
    vectors = as_matrix(words["embedding"]).copy()
    descend(vectors, word_indices, doc_indices, settings, rng)

    counts = np.bincount(word_indices, minlength=len(words))
    totals = (
        np.rint(vectors[:, :output_dim] / _GRAIN).astype(np.float64)
        * _GRAIN
        * counts[:, None]
    )
    return pa.table(
        {"word": words["word"], "n_occurrences": counts, "total": as_rows(totals)}
    )
