"""Compute exact token and n-gram counts for a corpus as DataFrames."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsloom.llm.batches import iter_text_slices
from newsloom.llm.runs import (
    END,
    END_SYMBOL,
    NO_SYMBOL,
    RUNS_PER_PARSE,
    SHARDED_RUNS,
    Alphabet,
    Runs,
    RunSieve,
    partition_by_shard,
    group_into_blocks,
    pair_keys,
    shard_count,
    split_tokens,
)

# A token is a heavy hitter if its count is at least this fraction of the average shard size.
_HEAVY_HITTER_SHARE = 0.25


def token_counts(texts: DataFrame) -> DataFrame:
    """Return `(token, count)` for a text column. Tokens are binary and include the end marker."""

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_slices(batches):
            tokens, _ = split_tokens(chunk)
            yield pa.record_batch(tokens.value_counts().flatten(), ["token", "count"])

    partials = texts.mapInArrow(count_tokens, "token binary, count long")
    return partials.groupBy("token").agg(F.sum("count").alias("count"))


@dataclass(frozen=True)
class RunCounter:
    """Counts n-grams of all lengths in one shuffle, without skew from frequent words or phrases.

    Each n-gram is sharded by its shortest suffix with a token that is not a heavy hitter, so one
    window covers all such n-grams ending at the same position. N-grams made up only of heavy
    hitters (symbols up to `last_heavy`) are pre-aggregated map-side and sharded by the full n-gram.
    """

    alphabet: Alphabet
    last_heavy: int
    n_shards: int

    @classmethod
    def of_tokens(
        cls, tokens: DataFrame, n_tokens: int, hot_threshold: int
    ) -> "RunCounter":
        """Build from `token_counts` output. Words with count >= `hot_threshold` form the alphabet."""
        hot = tokens.where(
            (F.col("count") >= hot_threshold) & (F.col("token") != END)
        ).toArrow()
        hot = hot.sort_by([("count", "descending"), ("token", "ascending")])
        n_shards = shard_count(tokens.sparkSession, n_tokens)
        n_heavy = int(
            (hot["count"].to_numpy() >= _HEAVY_HITTER_SHARE * n_tokens / n_shards).sum()
        )
        return cls(
            Alphabet.of(hot["token"].to_pylist()), END_SYMBOL + n_heavy, n_shards
        )

    def count(
        self, texts: DataFrame, tokens: DataFrame, max_n: int, min_count: int
    ) -> DataFrame:
        """Return `(run, length, count)` for n-grams of 2 to `max_n` tokens with count >= `min_count`.

        These cannot contain a word whose count in `tokens` is below `min_count`, so windows are
        truncated at such words.
        """

        def parse_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[Runs]:
            for block in group_into_blocks(
                (batch["token"] for batch in batches), RUNS_PER_PARSE
            ):
                words = pa.concat_arrays(block)
                yield self.alphabet.parse(words, np.empty((0, len(words))), 1)

        frequent_tokens = tokens.where(F.col("count") >= min_count).select("token")
        token_filter = RunSieve.of(
            frequent_tokens, frequent_tokens.count(), parse_tokens
        )

        def shard_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            streams = (
                self.alphabet.stream(chunk)[0] for chunk in iter_text_slices(batches)
            )
            filtered = (token_filter.sift(s, s.symbols[0] > NO_SYMBOL) for s in streams)
            yield from partition_by_shard(
                self._to_count(filtered, max_n), self.n_shards
            )

        def aggregate_shard(shard: pa.Table) -> pa.Table:
            ngrams, batches = Runs.unpack(shard["runs"]), []
            schema = pa.schema(
                {"run": pa.binary(), "length": pa.int32(), "count": pa.int64()}
            )
            counts_by_length = _suffix_counts(
                ngrams, self._n_deciding(ngrams), max(min_count, 1)
            )
            for n, suffixes in enumerate(counts_by_length, 2):
                phrases = self.alphabet.spell(suffixes, n)
                lengths = np.full(len(suffixes), n)
                batches.append(
                    pa.record_batch(
                        [phrases, lengths, suffixes.values[0]], schema=schema
                    )
                )
            return pa.Table.from_batches(batches, schema)

        shards = texts.mapInArrow(shard_ngrams, SHARDED_RUNS).groupBy("shard")
        return shards.applyInArrow(
            aggregate_shard, "run binary, length int, count long"
        )

    def _to_count(
        self, streams: Iterator[Runs], max_n: int
    ) -> Iterator[tuple[Runs, np.ndarray]]:
        """Yield the n-grams to shuffle with their shard key lengths (see `_n_deciding`).

        Windows with a non-heavy token are passed through; all-heavy n-grams are pre-aggregated.
        """
        for block in group_into_blocks(streams):
            heavy_suffixes = []
            for stream in block:
                windows = stream.windows(max_n)
                is_heavy = self._heavy_ends(windows)
                has_last = windows.symbols[0] != NO_SYMBOL
                n_heavy = is_heavy.sum(0, dtype=np.int16)
                suffixes = Runs(
                    windows.symbols * is_heavy, windows.spelt[:0], windows.values
                )
                heavy_suffixes.append(suffixes.take(np.flatnonzero(n_heavy >= 2)))
                non_heavy = np.flatnonzero(
                    has_last & (windows.lengths() > np.maximum(n_heavy, 1))
                )
                yield windows.take(non_heavy), n_heavy[non_heavy] + 1
            suffixes = Runs.concat(heavy_suffixes)
            for partial_counts in _suffix_counts(
                suffixes, np.ones(len(suffixes), "i1"), 1
            ):
                yield partial_counts, partial_counts.lengths()

    def _heavy_ends(self, ngrams: Runs) -> np.ndarray:
        """Return a mask of each n-gram's longest suffix made up only of heavy hitters."""
        is_heavy = (ngrams.symbols > NO_SYMBOL) & (ngrams.symbols <= self.last_heavy)
        for lag in range(1, len(is_heavy)):
            is_heavy[lag] &= is_heavy[lag - 1]
        return is_heavy

    def _n_deciding(self, ngrams: Runs) -> np.ndarray:
        return np.minimum(
            self._heavy_ends(ngrams).sum(0, dtype=np.int16) + 1, ngrams.lengths()
        )


def _suffix_counts(
    ngrams: Runs, min_lengths: np.ndarray, min_count: int
) -> Iterator[Runs]:
    """Yield the distinct suffixes with count >= `min_count`, for each length from 2 upwards.

    An n-gram only counts towards suffixes at least as long as its `min_lengths` entry. It is pruned
    once its suffix is too rare even across all n-grams, as no longer suffix can be more frequent.
    """
    indices = np.arange(len(ngrams))
    codes = ngrams.comparable(0, indices).astype(np.int64)
    is_candidate = True
    for lag in range(1, len(ngrams.symbols)):
        active = np.flatnonzero(
            is_candidate & (ngrams.symbols[lag].take(indices) != NO_SYMBOL)
        )
        indices = indices.take(active)
        codes, keys = pd.factorize(
            pair_keys(codes.take(active), ngrams.comparable(lag, indices))
        )
        weights = ngrams.values[0].take(indices).astype(np.float64)
        is_candidate = (np.bincount(codes, weights) >= min_count).take(codes)
        counts = np.bincount(codes, weights * (min_lengths.take(indices) <= lag + 1))
        index_by_code = np.empty(len(keys), np.int64)
        frequent = np.flatnonzero(counts >= min_count)
        index_by_code[codes] = indices
        symbols = ngrams.symbols.take(index_by_code[frequent], 1)
        symbols[lag + 1 :] = NO_SYMBOL
        yield Runs(symbols, ngrams.spelt, counts[frequent].astype(np.int64)[None])
