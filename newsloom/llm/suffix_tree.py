"""Scoring texts with a probabilistic suffix tree over words (Ron, Singer and Tishby, 1996)."""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from newsloom.llm.batches import mix64, lengths_to_offsets, slice_by_bytes
from newsloom.llm.documents import null_to_empty
from newsloom.llm.ngram_counts import RunCounter, token_counts
from newsloom.llm.runs import (
    RUNS_PER_PARSE,
    SHARDED_RUNS,
    Alphabet,
    RunIndex,
    Runs,
    RunSieve,
    partition_by_shard,
    group_into_blocks,
    pack_arrays,
    shard_count,
    unpack_arrays,
)
from newsloom.session import (
    materialise,
    materialise_with_metrics,
    get_shuffle_partitions,
)

# Weights that each occurrence of an n-gram contributes to its document's totals.
_WEIGHT_COLUMNS = ("n_known", "log_counts", "gain")
_WEIGHT_SUMS_SCHEMA = ", ".join(
    ["row long", *(f"{name} double" for name in _WEIGHT_COLUMNS)]
)


@dataclass(frozen=True)
class TreeSettings:
    """Context selection and smoothing parameters for a suffix tree.

    An n-gram is a candidate, either as a context or as a context plus its next token, if it occurs
    at least `min_count` times, regardless of corpus size.

    A context is retained if its count times its Kullback-Leibler divergence from its parent, in
    nats, is at least `min_divergence` per candidate next token.

    A candidate is hot if it occurs in at least `hot_share` of all positions. There are at most
    `1 / hot_share` hot n-grams of each length. They are sent to every task, while the others are
    joined. The threshold does not affect scores.
    """

    max_depth: int = 3
    min_count: int = 4
    hot_share: float = 2e-6
    min_divergence: float = 1.0
    discount: float = 0.75


@dataclass(frozen=True)
class HotRuns:
    """The hot n-grams, replicated to every task. Every suffix of a hot n-gram is also hot.

    Other (cold) n-grams, and the text windows ending in them, are sharded by their shortest cold
    suffix. This avoids skew on text that resembles the training corpus.
    """

    alphabet: Alphabet
    index: RunIndex
    width: int

    def score(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Sum the weights of the hot n-grams in each row.

        The first row of each slice carries the packed `tokens` and row `sizes` of the whole slice.
        """
        for batch in batches:
            for texts in slice_by_bytes(batch["text"]):
                rows = batch[: len(texts)]
                batch = batch[len(texts) :]
                stream, n_tokens = self.alphabet.stream(texts)
                matches = self.index.look_up(stream.windows(self.width))
                starts, nulls = lengths_to_offsets(n_tokens)[:-1], [None] * len(texts)
                sums = (
                    np.add.reduceat(values.take(matches), starts)
                    for values in self.index.sums
                )
                tokens = replace(
                    stream, values=self.index.lengths.take(matches)[None]
                ).pack()
                sizes = pack_arrays(rows["row"].to_numpy(), n_tokens)
                columns = {
                    "row": rows["row"],
                    **dict(zip(_WEIGHT_COLUMNS, sums)),
                    "doc_id": rows["doc_id"],
                    "n_tokens": n_tokens,
                    "tokens": pa.array([tokens, *nulls][:-1], pa.binary()),
                    "sizes": pa.array([sizes, *nulls][:-1], pa.binary()),
                }
                yield pa.record_batch(columns)

    def sharded_windows(
        self, scored: DataFrame, sieve: RunSieve, n_shards: int
    ) -> DataFrame:
        """Shard the windows in the output of `score` that may end in cold n-grams, with row ids."""
        width = self.width

        def find_candidate_windows(
            tokens: pa.Scalar, sizes: pa.Scalar
        ) -> tuple[Runs, np.ndarray]:
            stream = Runs.unpack([tokens])
            row_ids = np.repeat(*unpack_arrays(sizes))
            (hot_lengths,) = stream.values
            windows = sieve.sift(
                replace(stream, values=row_ids[None]).windows(width), hot_lengths
            )
            candidates = np.flatnonzero(hot_lengths < windows.lengths())
            return windows.take(candidates), hot_lengths[candidates] + 1

        def shard_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            chunks = (
                find_candidate_windows(*row)
                for batch in batches
                for row in zip(*batch.columns)
            )
            yield from partition_by_shard(chunks, n_shards)

        return (
            scored.select("tokens", "sizes")
            .dropna()
            .mapInArrow(shard_batches, SHARDED_RUNS)
        )

    def sharded_weights(self, weights: DataFrame, n_shards: int) -> DataFrame:
        """Shard the cold n-grams packed in the `runs` column, along with their weights."""

        def shard_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            index = self.index
            chunks = (
                (ngrams, index.lengths[index.look_up(ngrams)] + 1)
                for ngrams in _unpack_runs(batches)
            )
            yield from partition_by_shard(chunks, n_shards)

        return weights.mapInArrow(shard_batches, SHARDED_RUNS)


@dataclass(frozen=True)
class SuffixTreeModel:
    """A suffix tree stored as distributed tables of retained `contexts` and n-gram weights.

    Root (unigram) probabilities are `(count + 1) / root_total`. A text's log10 likelihood ratio of
    tree to root is the sum of `gain` over its n-grams. The `hot` n-grams are held in memory.
    """

    contexts: DataFrame
    hot: HotRuns
    other_weights: DataFrame
    sieve: RunSieve
    n_tokens: int
    root_total: int

    @classmethod
    def fit(
        cls, docs: DataFrame, settings: TreeSettings = TreeSettings()
    ) -> "SuffixTreeModel":
        """Fit a model by counting the tokens, then the n-grams, in `text`. Duplicate rows all count.

        Text is split on ASCII whitespace, A to Z are lower-cased, and an end token is appended.
        """
        texts = docs.select(null_to_empty("text").alias("text"))
        width = settings.max_depth + 1
        tokens = _materialise_and_release(token_counts(texts))
        n_tokens, n_distinct = tokens.agg(
            F.zeroifnull(F.sum("count")), F.count("*")
        ).first()
        root_total = n_tokens + n_distinct + 1
        hot_threshold = max(
            settings.min_count, math.ceil(settings.hot_share * n_tokens)
        )
        counter = RunCounter.of_tokens(tokens, n_tokens, hot_threshold)
        ngrams = _materialise_and_release(
            counter.count(texts, tokens, width, settings.min_count)
        )
        ngram_probs = _materialise_and_release(
            _ngram_probabilities(tokens, ngrams, root_total, settings)
        )
        contexts = _materialise_and_release(_retained_contexts(ngram_probs, settings))
        alphabet = counter.alphabet
        n_partitions = get_shuffle_partitions(docs.sparkSession)
        weights = _compute_weights(tokens, ngram_probs, contexts).coalesce(n_partitions)
        packed = _materialise_and_release(
            _pack_weights(weights, alphabet, width, hot_threshold)
        )

        hot_packed = packed.where("is_hot").toArrow()["runs"]
        empty = alphabet.parse(
            pa.array([], pa.binary()), np.zeros((len(_WEIGHT_COLUMNS), 0)), width
        )
        index = RunIndex.of(Runs.unpack(hot_packed) if len(hot_packed) else empty)
        hot = HotRuns(alphabet, index, width)
        cold = packed.where("NOT is_hot")
        sieve = RunSieve.of(
            cold, cold.agg(F.zeroifnull(F.sum("n_runs"))).first()[0], _unpack_runs
        )
        return cls(contexts, hot, cold, sieve, n_tokens, root_total)

    def score(self, docs: DataFrame) -> DataFrame:
        """Return `(doc_id, n_tokens, n_known, base_score, score)` for every row, regardless of id.

        `score` is the log10 probability of the whole text, and `base_score` is the same under the
        unigram model. A null or empty text consists of the end token only. Unknown words have a
        count of 0, and a model fitted on an empty corpus always scores 0. Other columns are ignored.

        Hot words and n-grams are scored map-side. All others are joined to their weights.
        """
        row_id = F.monotonically_increasing_id().alias("row")
        texts = docs.select(row_id, "doc_id", null_to_empty("text").alias("text"))
        id_type = texts.schema["doc_id"].dataType.simpleString()
        extra_fields = f"doc_id {id_type}, n_tokens long, tokens binary, sizes binary"
        partial_sums = texts.mapInArrow(
            self.hot.score, f"{_WEIGHT_SUMS_SCHEMA}, {extra_fields}"
        )
        hot_sums, n_windows = materialise_with_metrics(partial_sums, F.sum("n_tokens"))
        n_shards = shard_count(docs.sparkSession, max(n_windows or 0, self.n_tokens))
        windows = self.hot.sharded_windows(hot_sums, self.sieve, n_shards)
        weights = self.hot.sharded_weights(self.other_weights, n_shards)
        cold_sums = _sum_weights_by_row(windows, weights, n_shards // 4)
        cold_sums = cold_sums.toDF("row", *(f"more_{name}" for name in _WEIGHT_COLUMNS))

        n_known, log_counts, gain = (
            F.col(c) + F.zeroifnull(f"more_{c}") for c in _WEIGHT_COLUMNS
        )
        base_score = log_counts - F.col("n_tokens") * math.log10(self.root_total)
        return (
            hot_sums.drop("tokens", "sizes")
            .join(cold_sums, "row", "left")
            .select(
                "doc_id",
                "n_tokens",
                n_known.cast("long").alias("n_known"),
                base_score.alias("base_score"),
                (base_score + gain).alias("score"),
            )
        )


def _ngram_probabilities(
    tokens: DataFrame, ngrams: DataFrame, root_total: int, settings: TreeSettings
) -> DataFrame:
    """Add each n-gram's context count (`total`) and two probabilities of its last token.

    `own` is the discounted probability given the context. `inherited` is the probability given the
    parent context, which is the context without its first token.
    """
    unigrams = tokens.where(F.col("count") >= settings.min_count)
    is_context = F.col("length") <= settings.max_depth
    totals = unigrams.union(ngrams.where(is_context).select("run", "count")).toDF(
        "context", "total"
    )
    prob = ((F.col("count") - settings.discount) / F.col("total")).alias("own")
    with_totals = _join_on_affix(ngrams, F.col("length") - 1, totals, "context")
    probs = _materialise_and_release(with_totals.select(*ngrams.columns, "total", prob))
    root_probs = unigrams.select("token", (F.col("count") + 1) / root_total)
    parents = root_probs.union(probs.where(is_context).select("run", "own")).toDF(
        "suffix", "inherited"
    )
    return _join_on_affix(probs, 1 - F.col("length"), parents, "suffix")


def _retained_contexts(ngram_probs: DataFrame, settings: TreeSettings) -> DataFrame:
    """Return `(context, depth, total, log_back_off)` for divergent contexts and their suffixes.

    A context's leftover probability mass goes to all other tokens, in proportion to their
    probabilities under the parent context.
    """
    depth, prob = F.col("length") - 1, F.col("own")
    by_context = ngram_probs.groupBy(
        _prefix_or_suffix("run", depth).alias("context"), depth.alias("depth")
    )
    leftover_mass = 1 - F.sum(prob)
    back_off = leftover_mass / (1 - F.sum("inherited"))
    divergence = F.sum(prob * F.log(prob / F.col("inherited"))) + leftover_mass * F.log(
        back_off
    )
    context_stats = by_context.agg(
        F.max("total").alias("total"),
        F.log10(back_off).alias("log_back_off"),
        (F.max("total") * divergence >= settings.min_divergence * F.count("*")).alias(
            "differs"
        ),
    )
    suffix_depths = F.sequence(
        F.when(F.col("differs"), 1).otherwise(F.col("depth")), "depth"
    )
    suffixes = context_stats.withColumn("n", F.explode(suffix_depths))
    is_full = F.expr("n = depth")
    by_suffix = suffixes.groupBy(_prefix_or_suffix("context", -F.col("n")), "n")
    stat_aggs = (
        F.max(F.when(is_full, F.col(name))) for name in ("total", "log_back_off")
    )
    retained = by_suffix.agg(*stat_aggs, F.bool_or("differs").alias("differs")).where(
        "differs"
    )
    return retained.drop("differs").toDF("context", "depth", "total", "log_back_off")


def _compute_weights(
    tokens: DataFrame, ngram_probs: DataFrame, contexts: DataFrame
) -> DataFrame:
    """Return `(run, count, n_known, log_counts, gain)`, with one row per n-gram and role.

    An n-gram can act as a token, a context, or a continuation of a context. A retained context
    adds its back-off weight regardless of the next token. Each continuation cancels that weight
    and replaces the inherited probability with its own.
    """
    zero, count = F.lit(0.0), F.col("count")
    continuations = _join_on_affix(
        ngram_probs, F.col("length") - 1, contexts, "context"
    )
    gain = F.log10(F.col("own") / F.col("inherited")) - F.col("log_back_off")
    return (
        tokens.select(
            "token", count, (count > 0).cast("double"), F.log10(count + 1), zero
        )
        .union(contexts.select("context", "total", zero, zero, "log_back_off"))
        .union(continuations.select("run", count, zero, zero, gain))
        .toDF("run", "count", *_WEIGHT_COLUMNS)
    )


def _pack_weights(
    weights: DataFrame, alphabet: Alphabet, width: int, hot_threshold: int
) -> DataFrame:
    """Pack weights into `(is_hot, n_runs, runs)` blocks, so that they are parsed only once."""

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in map(
            pa.Table.from_batches, group_into_blocks(batches, RUNS_PER_PARSE)
        ):
            values = np.stack([block[name].to_numpy() for name in _WEIGHT_COLUMNS])
            ngrams = alphabet.parse(block["run"].combine_chunks(), values, width)
            is_hot = block["count"].to_numpy() >= hot_threshold
            for flag in np.unique(is_hot).tolist():
                group = ngrams.take(np.flatnonzero(is_hot == flag))
                yield pa.record_batch(
                    dict(is_hot=[flag], n_runs=[len(group)], runs=[group.pack()])
                )

    return weights.mapInArrow(pack_batches, "is_hot boolean, n_runs long, runs binary")


def _unpack_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[Runs]:
    return (Runs.unpack([packed]) for batch in batches for packed in batch["runs"])


def _materialise_and_release(df: DataFrame) -> DataFrame:
    """Materialise a DataFrame and let Spark clean up the shuffle files written to compute it."""
    materialised = materialise(df)
    df._jdf.queryExecution().toRdd().cleanShuffleDependencies(False)
    return materialised


def _prefix_or_suffix(ngram_col: str, n_tokens: Column) -> Column:
    """Return the first `n_tokens` tokens of an n-gram, counting from the end if negative."""
    ngram_str = F.col(ngram_col).cast("string")
    return F.call_function("substring_index", ngram_str, F.lit(" "), n_tokens).cast(
        "binary"
    )


def _join_on_affix(
    ngrams: DataFrame, n_tokens: Column, lookup: DataFrame, key: str
) -> DataFrame:
    """Join each n-gram's prefix or suffix to the unique `key`. A hash join avoids sorting."""
    return ngrams.join(
        lookup.hint("shuffle_hash"), _prefix_or_suffix("run", n_tokens) == F.col(key)
    ).drop(key)


def _sum_weights_by_row(
    windows: DataFrame, weights: DataFrame, n_partitions: int
) -> DataFrame:
    """Sum window weights per row: pre-aggregate in each task, then merge by row hash bucket.

    A single UDF both joins a task's shards and buckets the partial sums. A second UDF in the same
    stage would double the Python workers on every executor, which Spark keeps for later tasks.
    """

    def group_by_partition(df: DataFrame, key: str) -> GroupedData:
        with_task = df.withColumn("task", (F.col(key) % n_partitions).cast("int"))
        return with_task.repartitionById(n_partitions, "task").groupBy("task")

    def join_shards(windows: pa.Table, weights: pa.Table) -> pa.Table:
        shards = np.intersect1d(
            windows["shard"].to_numpy(), weights["shard"].to_numpy()
        )
        if not len(shards):
            return pa.table({})
        row_ids, sums = _merge_partial_sums(
            _score_shard(windows, weights, shard) for shard in shards
        )
        buckets = (mix64(row_ids.view(np.uint64)) % np.uint64(n_partitions)).astype(
            np.int64
        )
        groups = np.split(
            np.lexsort((row_ids, buckets)), np.bincount(buckets).cumsum()[:-1]
        )
        packed = [
            pack_arrays(row_ids[idx], sums.take(idx, 1)) if len(idx) else None
            for idx in groups
        ]
        return pa.table({"sums": pa.array([packed], pa.list_(pa.binary()))})

    def merge_bucket(bucket: pa.Table) -> pa.Table:
        row_ids, sums = _merge_partial_sums(map(unpack_arrays, bucket["sums"]))
        return pa.table([row_ids, *sums], ["row", *_WEIGHT_COLUMNS])

    cogrouped = group_by_partition(windows, "shard").cogroup(
        group_by_partition(weights, "shard")
    )
    joined = cogrouped.applyInArrow(join_shards, "sums array<binary>")
    buckets = joined.select(F.posexplode("sums").alias("bucket", "sums")).dropna()
    return group_by_partition(buckets, "bucket").applyInArrow(
        merge_bucket, _WEIGHT_SUMS_SCHEMA
    )


def _score_shard(
    windows: pa.Table, weights: pa.Table, shard: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row ids that a shard contributes to and their partial sums per weight column."""

    def unpack_shard(table: pa.Table) -> Runs:
        return Runs.unpack(table["runs"].filter(table["shard"].to_numpy() == shard))

    index = RunIndex.of(unpack_shard(weights))
    ngrams = unpack_shard(windows)
    matches = index.look_up(ngrams)
    nonzero = np.flatnonzero(index.sums.any(axis=0).take(matches))
    return _merge_partial_sums(
        [(ngrams.values[0, nonzero], index.sums.take(matches[nonzero], 1))]
    )


def _merge_partial_sums(
    partials: Iterable[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    row_ids, weights = map(np.hstack, zip(*partials))
    inverse, unique_ids = pd.factorize(row_ids)
    return unique_ids, np.stack(
        [np.bincount(inverse, values) for values in weights], dtype=np.float64
    )
