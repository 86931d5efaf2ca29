"""Join and collect helpers that are safe for large tables and skewed keys."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from newsloom.session import (
    materialise,
    materialise_with_metrics,
    get_shuffle_partitions,
)

BROADCAST_LIMIT_SETTING = "spark.newsloom.broadcastLimitBytes"
MIN_COPIES_PER_CHUNK = 1_000
CHUNKS_PER_TASK = 8


def broadcast_limit(spark: SparkSession) -> int:
    """Return the maximum number of bytes an operator may broadcast."""
    return int(spark.conf.get(BROADCAST_LIMIT_SETTING, str(64 * 2**20)))


def collect_bounded(df: DataFrame, max_rows: int, description: str) -> list[Row]:
    """Collect a small DataFrame, raising rather than truncating if it exceeds `max_rows`."""
    rows = df.take(max_rows + 1)
    if len(rows) > max_rows:
        raise ValueError(f"expected at most {max_rows} {description}")
    return rows


@dataclass(frozen=True)
class Lookup:
    """A stored lookup table with few rows per key, for joining to heavily skewed data.

    The table's size is measured rather than estimated. A small table is broadcast in full. For a
    large table, only the entries for hot keys are broadcast. Rows with those keys are joined
    map-side and only the rest are shuffled (a few percent when the keys are words).

    Detecting hot keys takes an extra pass over the input. If the table already holds key counts
    for that input, set `uses` to the name of the count column to skip the pass.
    """

    table: DataFrame
    key: str
    n_bytes: int
    uses: str | None = None

    @classmethod
    def stored(cls, table: DataFrame, key: str) -> "Lookup":
        """Create a lookup from a table that is cheap to re-read."""
        return cls(table, key, table.agg(_total_bytes(table)).first()[0])

    @classmethod
    def computed(cls, df: DataFrame, key: str, uses: str | None = None) -> "Lookup":
        """Create a lookup from a computed DataFrame, materialising and measuring it in one pass."""
        table, n_bytes = materialise_with_metrics(df, _total_bytes(df))
        return cls(table, key, n_bytes, uses)

    @property
    def is_small(self) -> bool:
        """Whether the whole table will be broadcast."""
        return self.n_bytes <= broadcast_limit(self.table.sparkSession)

    @property
    def at_hand(self) -> DataFrame:
        """The broadcastable entries: the whole table if small, else the most frequent by `uses`."""
        return self.table if self.is_small else self._most_used[1]

    def rereadable(self, df: DataFrame) -> DataFrame:
        """Materialise an expensive DataFrame if `join` will read it more than once."""
        return df if self.is_small else materialise(df)

    def join(self, df: DataFrame, how: str = "inner") -> DataFrame:
        """Join `df` to the table on the join key; `how` is `inner`, `left`, `semi` or `anti`."""
        if self.is_small:
            return df.join(F.broadcast(self.table), self.key, how)

        hot_keys, hot_entries = (
            self._most_used if self.uses else self._hot_part(self.hot_keys(df))
        )
        is_hot = F.col(self.key).eqNullSafe(F.col("hot_key"))
        keeps_unmatched = how in ("left", "anti")
        map_side_df = df.join(hot_keys, is_hot, "semi") if keeps_unmatched else df
        shuffled = df.join(hot_keys, is_hot, "anti").join(
            self.table.hint("merge"), self.key, how
        )
        return map_side_df.join(hot_entries, self.key, how).union(shuffled)

    def join_few(self, df: DataFrame, how: str = "inner") -> DataFrame:
        """Like `join`, for low match rates: rows rejected by a Bloom filter are not shuffled."""
        if self.is_small:
            return self.join(df, how)
        joined = self.join(df.join(*self._filter, "semi"), how)
        if how in ("inner", "semi"):
            return joined
        return joined.unionByName(
            df.join(*self._filter, "anti"), allowMissingColumns=True
        )

    def hot_keys(self, df: DataFrame) -> DataFrame:
        """Return each `hot_key` whose share of rows is at least its share of the broadcast limit.

        Row shares sum to one, so these keys and their entries always fit within the limit.
        """
        key_counts, n_rows = materialise_with_metrics(
            df.groupBy(self.key).count(), F.sum("count")
        )
        key_sizes = self.table.groupBy(self.key).agg(
            _total_bytes(self.table).alias("n_bytes")
        )
        return self._worth_sending(key_counts.join(key_sizes, self.key, "left"), n_rows)

    @cached_property
    def _filter(self) -> tuple[DataFrame, Column]:
        bloom_filter, might_contain = _build_bloom_filter(
            self.table, self.key, self.table.count()
        )
        return F.broadcast(materialise(bloom_filter)), might_contain

    @cached_property
    def _most_used(self) -> tuple[DataFrame, DataFrame]:
        count = F.sum(self.uses).alias("count")
        size = _total_bytes(self.table).alias("n_bytes")
        key_stats = self.table.groupBy(self.key).agg(count, size)
        return self._hot_part(
            self._worth_sending(key_stats, self.table.agg(count).first()[0])
        )

    def _worth_sending(self, key_stats: DataFrame, n_rows: int) -> DataFrame:
        required_bytes = _row_bytes([self.key]) + F.coalesce("n_bytes", F.lit(0))
        budget = (
            F.col("count") / F.lit(n_rows) * broadcast_limit(key_stats.sparkSession)
        )
        return key_stats.filter(budget >= required_bytes).select(
            F.col(self.key).alias("hot_key")
        )

    def _hot_part(self, hot_keys: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the hot keys and their entries, both materialised and marked for broadcast."""
        broadcast_keys = F.broadcast(materialise(hot_keys))
        entries = self.table.join(
            broadcast_keys, F.col(self.key) == F.col("hot_key"), "semi"
        )
        return broadcast_keys, F.broadcast(materialise(entries))


def lookup_join(
    df: DataFrame, table: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join a computed, skewed `df` to a computed `table` with few rows per key; see `Lookup`."""
    lookup = Lookup.computed(table, key)
    return lookup.join(lookup.rereadable(df), how)


def sieve(df: DataFrame, keys_df: DataFrame, key: str, n_keys: int) -> DataFrame:
    """Pre-filter `df` to rows whose key may be in the stored `keys_df`, without shuffling `df`.

    The keys are broadcast as a Bloom filter capped at the broadcast limit. All matching rows are
    kept, and the false positive rate grows with the number of keys.
    """
    bloom_filter, might_contain = _build_bloom_filter(keys_df, key, n_keys)
    return df.join(F.broadcast(bloom_filter), might_contain, "semi")


def repeat_rows(
    df: DataFrame, key: str, count_col: str, chunk: int = MIN_COPIES_PER_CHUNK
) -> DataFrame:
    """Repeat each row `count_col` times (at least once), numbering the copies in `copy_no`.

    The result is cheap to re-read. Rows are exploded without a shuffle unless one has a skewed
    count. Its copies are then generated in chunks across all tasks and mixed with the other rows:
    written alone, they would compress so well that a later scan would assign them all to one task.
    """
    n_tasks = get_shuffle_partitions(df.sparkSession)
    n_chunks = CHUNKS_PER_TASK * n_tasks
    materialised, max_count, total = materialise_with_metrics(
        df, F.max(count_col), F.sum(count_col)
    )
    if not total or max_count <= max(chunk, total / n_chunks):
        copy_indices = F.sequence(F.lit(0), F.col(count_col) - 1)
        return materialised.withColumn("copy_no", F.explode(copy_indices)).drop(
            count_col
        )

    start = F.col("first_copy")
    size = F.greatest(F.lit(chunk), F.ceil(F.col(count_col) / n_chunks))
    chunk_starts = F.explode(F.sequence(F.lit(0), F.col(count_col) - 1, size))
    # Fix the partition count, or adaptive execution would coalesce on the pre-explode size.
    chunks = materialise(
        materialised.withColumn("first_copy", chunk_starts).repartition(
            n_tasks, key, start
        )
    )
    chunk_copy_indices = F.sequence(start, F.least(start + size, F.col(count_col)) - 1)
    return chunks.withColumn("copy_no", F.explode(chunk_copy_indices)).drop(
        "first_copy", count_col
    )


def _build_bloom_filter(
    keys_df: DataFrame, key: str, n_keys: int
) -> tuple[DataFrame, Column]:
    """Return a Bloom filter as a broadcastable table of 64-bit words, and its join condition."""
    n_words = max(1, min(4 * n_keys, broadcast_limit(keys_df.sparkSession) // 32))
    word_idx = F.pmod(F.shiftright(F.xxhash64(key), 18), F.lit(n_words))
    bit_positions = [
        f"int((xxhash64(`{key}`) >> {shift}) & 63)" for shift in (0, 6, 12)
    ]
    mask = F.expr(
        " | ".join(f"shiftleft(1L, {position})" for position in bit_positions)
    )
    words = keys_df.groupBy(word_idx.alias("sieve_word")).agg(
        F.bit_or(mask).alias("sieve_bits")
    )
    return words, (word_idx == F.col("sieve_word")) & (
        F.col("sieve_bits").bitwiseAND(mask) == mask
    )


def _row_bytes(columns: Sequence[str]) -> Column:
    """Return the row's size in bytes as text, plus hash table overhead for each value."""
    return F.octet_length(F.struct(*columns).cast("string")) + 16 * len(columns)


def _total_bytes(table: DataFrame) -> Column:
    return F.coalesce(F.sum(_row_bytes(table.columns)), F.lit(0))
