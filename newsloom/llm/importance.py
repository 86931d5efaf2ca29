"""Select documents similar to a target corpus by importance resampling (Xie et al., 2023)."""

import math
import string
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsloom.llm.batches import (
    GOLDEN,
    WHITE_SPACE,
    Words,
    map_texts,
    mix64,
    parent_row_indices,
    iter_text_slices,
)
from newsloom.llm.documents import (
    wrap_with_key,
    null_to_empty,
    deterministic_uniform,
    unwrap_rows,
)
from newsloom.operators.ranking import add_global_row_number
from newsloom.session import materialise_with_metrics

# Treat runs of punctuation as separate tokens, since they are a strong signal of text quality.
TOKEN_BYTE_CLASSES = bytes(
    0 if byte in WHITE_SPACE else 1 + (chr(byte) in string.punctuation)
    for byte in range(256)
)
# Weights are normalised to a passage of this many n-grams (about 256 tokens).
NGRAMS_PER_PASSAGE = 512


@dataclass(frozen=True)
class ImportanceModel:
    """Hashed unigram and bigram model storing ln P(bucket | target) - ln P(bucket | raw)."""

    log_ratios: np.ndarray

    @classmethod
    def fit(
        cls,
        target: DataFrame,
        raw: DataFrame,
        n_buckets: int = 2**18,
        prior_count: float = 10.0,
    ) -> "ImportanceModel":
        """Fit on n-gram counts from the `text` column of both corpora, including duplicate rows.

        The target distribution is the raw distribution reweighted by each bucket's ratio of
        observed to expected target counts. Both counts are smoothed by adding `prior_count`, so
        sparse buckets have a ratio near 1, and an empty target makes every weight 1.
        """
        if prior_count <= 0:
            raise ValueError("prior_count must be positive")
        raw_counts, target_counts = (
            bucket_counts(docs, n_buckets) for docs in (raw, target)
        )
        expected_counts = raw_counts * (target_counts.sum() / max(raw_counts.sum(), 1))
        ratios = (target_counts + prior_count) / (expected_counts + prior_count)
        mean_ratio = np.average(
            ratios, weights=raw_counts if raw_counts.any() else None
        )
        return cls(np.log(ratios / mean_ratio))

    def weigh(self, docs: DataFrame, min_score: float = -0.1) -> DataFrame:
        """Add or replace `score` (the mean log ratio per n-gram), `log_weight` and `like_target`.

        Weights are normalised to a fixed passage length. Otherwise they would grow with text
        length, and sampling would favour the longest texts over the best ones.

        `like_target` is true for scores of at least `min_score`. When most raw text is high
        quality, good texts score around 0, so the default is slightly negative. Texts are not
        truncated. Null or blank texts get a log weight and score of 0 and a false `like_target`.
        """
        sums = map_texts("text", self._sums, "struct<n_grams: long, log_ratio: double>")
        score = sums["log_ratio"] / F.greatest(sums["n_grams"], F.lit(1))
        log_weight = score * NGRAMS_PER_PASSAGE
        like_target = (sums["n_grams"] > 0) & (score >= min_score)
        return docs.withColumns(
            dict(log_weight=log_weight, score=score, like_target=like_target)
        )

    def _sums(self, texts: pa.Array) -> pa.Array:
        buckets, row_indices = hashed_ngrams(texts, len(self.log_ratios))
        sums = np.bincount(row_indices, self.log_ratios[buckets], len(texts)).astype(
            np.float64
        )
        counts = np.bincount(row_indices, minlength=len(texts))
        return pa.StructArray.from_arrays([counts, sums], ["n_grams", "log_ratio"])


def resample(df: DataFrame, fraction: float, seed: int = 0) -> DataFrame:
    """Add or replace `rank` and `selected` to mark a weighted sample without replacement.

    Rows are ranked from 0 by `log_weight` plus Gumbel noise, and the top `fraction`, rounded up,
    is selected. The noise depends only on `doc_id` and the seed. Duplicate rows tie and get
    consecutive ranks; null weights rank last. This sorts whole rows, so drop the text column first.
    """
    if not 0 <= fraction <= 1:
        raise ValueError("share must lie between 0 and 1")
    gumbel = -F.log(-F.log(deterministic_uniform(F.lit(seed), "doc_id")))
    keyed, n_rows = materialise_with_metrics(
        wrap_with_key(df, F.col("log_weight") + gumbel), F.count("*")
    )
    ranked = unwrap_rows(
        add_global_row_number(keyed, [F.desc("key"), "row.doc_id"], "rank"), "rank"
    )
    return ranked.withColumn(
        "selected", F.col("rank") < math.ceil(Fraction(str(fraction)) * n_rows)
    )


def select_target_corpus(
    docs: DataFrame, labels: DataFrame, max_documents: int = 200_000
) -> DataFrame:
    """Select up to `max_documents` documents labelled high quality and not flagged as toxic.

    The limit keeps the id set small enough to broadcast. The sample depends only on the ids.
    """
    eligible = labels.filter((F.col("quality") == 1) & ~F.col("toxic").eqNullSafe(1))
    sample = (
        eligible.select("doc_id")
        .distinct()
        .orderBy(deterministic_uniform("doc_id"))
        .limit(max_documents)
    )
    return docs.join(F.broadcast(sample), "doc_id", "semi")


def bucket_counts(docs: DataFrame, n_buckets: int) -> np.ndarray:
    """Count n-grams per hash bucket across all texts, pre-aggregating within each partition."""

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(n_buckets, np.int64)
        for texts in iter_text_slices(batches):
            counts += np.bincount(
                hashed_ngrams(texts, n_buckets)[0], minlength=n_buckets
            )
        yield pa.record_batch(
            {"bucket": np.flatnonzero(counts), "n": counts[counts > 0]}
        )

    partials = docs.select(null_to_empty("text")).mapInArrow(
        count_ngrams, "bucket long, n long"
    )
    totals = partials.groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(n_buckets, np.int64)
    counts[totals["bucket"].to_numpy()] = totals["n"].to_numpy()
    return counts


def hashed_ngrams(texts: pa.Array, n_buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash bucket and source row index of every unigram and bigram."""
    tokens = Words.of(texts, TOKEN_BYTE_CLASSES)
    hashes = tokens.hashes()
    row_indices = parent_row_indices(tokens.offsets)
    is_same_row = row_indices[:-1] == row_indices[1:]
    bigrams = mix64(hashes[:-1] * GOLDEN + hashes[1:])[is_same_row]
    buckets = (np.append(hashes, bigrams) >> np.uint64(32)) * np.uint64(
        n_buckets
    ) >> np.uint64(32)
    return buckets.view(np.int64), np.append(row_indices, row_indices[1:][is_same_row])
