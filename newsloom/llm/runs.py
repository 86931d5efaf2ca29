"""Token n-grams ("runs") as numpy arrays: encoding, lookup and serialisation for shuffles.

N-grams are always compared token by token. Hashes are only used to assign shards and to filter out
n-grams that cannot be in a table.
"""

import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence, Sized
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from newsloom.llm.batches import (
    GOLDEN,
    as_binaries,
    as_bytes,
    as_lists,
    lengths_to_offsets,
    word_hashes,
)
from newsloom.operators.joins import broadcast_limit
from newsloom.session import get_shuffle_partitions

# Words are never empty, so the empty token can mark the end of a text. It also marks the start.
END = b""
NO_SYMBOL, END_SYMBOL = 0, 1
RUNS_PER_SHARD = 2**20
SHARDED_RUNS = "shard long, runs binary"
# Parse n-grams in batches of this size, because each call hashes the whole vocabulary.
RUNS_PER_PARSE = 2**17
_SEGMENT_BITS = 2**22


def shard_count(spark: SparkSession, n_runs: int) -> int:
    """Return a shard count high enough to keep all tasks busy and fit each shard in task memory."""
    return max(4 * get_shuffle_partitions(spark), n_runs // RUNS_PER_SHARD)


def split_tokens(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the flattened tokens (ASCII-lowercased words, then `END`) and the count per text."""
    trimmed = pc.ascii_trim_whitespace(pc.ascii_lower(texts.cast(pa.string())))
    # A trailing space makes the split emit `END`. An empty text already splits to `END`.
    suffix = pc.if_else(pc.equal(trimmed, ""), "", " ")
    token_lists = pc.ascii_split_whitespace(
        pc.binary_join_element_wise(trimmed, suffix, "")
    )
    return token_lists.flatten().cast(
        pa.binary()
    ), token_lists.value_lengths().to_numpy().astype(np.int64)


@dataclass(frozen=True)
class Runs:
    """A batch of n-grams, one per column of `symbols` (last token first) and of `values`.

    A positive symbol is a token ID in the `Alphabet`. A negative symbol `s` refers to the
    out-of-vocabulary (OOV) word `spelt[~s]`. Shorter n-grams are padded with `NO_SYMBOL`.
    """

    symbols: np.ndarray
    spelt: pa.Array
    values: np.ndarray

    @classmethod
    def concat(cls, parts: Sequence["Runs"]) -> "Runs":
        """Concatenate batches. The result may contain duplicate OOV words; see `unified`."""
        offsets = lengths_to_offsets([len(part.spelt) for part in parts]).astype(
            np.int32
        )
        symbols = np.hstack(
            [p.symbols - (p.symbols < 0) * offset for p, offset in zip(parts, offsets)]
        )
        oov_words = pa.concat_arrays([part.spelt for part in parts])
        return cls(symbols, oov_words, np.hstack([part.values for part in parts]))

    @classmethod
    def unpack(cls, payloads: Iterable[pa.Scalar]) -> "Runs":
        """Deserialise one or more `pack` payloads, which store each OOV occurrence separately."""
        symbols, word_bytes, word_lengths, values = _concat_parts(
            map(unpack_arrays, payloads)
        )
        symbols -= 1
        symbols[_spelt_word_indices(symbols)] = ~np.arange(
            len(word_lengths), dtype=np.int32
        )
        return cls(
            symbols, as_binaries(word_bytes, lengths_to_offsets(word_lengths)), values
        )

    def pack(self) -> bytes:
        """Serialise and compress the n-grams, dropping unreferenced OOV words."""
        return pack_arrays(*_RunSegments(self, np.array([0, len(self)])).arrays(0))

    def unified(self) -> "Runs":
        """Deduplicate OOV words so each has one symbol, as required to compare n-grams."""
        encoded = self.spelt.dictionary_encode()
        oov_indices = np.flatnonzero(self.symbols < 0)
        symbols = self.symbols.copy()
        symbols.put(
            oov_indices, ~encoded.indices.to_numpy()[~symbols.take(oov_indices)]
        )
        return Runs(symbols, encoded.dictionary, self.values)

    def __len__(self) -> int:
        return self.symbols.shape[1]

    def lengths(self) -> np.ndarray:
        """Return the number of tokens in each n-gram."""
        return (self.symbols != NO_SYMBOL).sum(0, dtype=np.int16)

    def take(self, indices: np.ndarray) -> "Runs":
        """Return the n-grams at the given indices."""
        return Runs(
            self.symbols.take(indices, 1), self.spelt, self.values.take(indices, 1)
        )

    def windows(self, width: int) -> "Runs":
        """Return the n-gram ending at each token of whole texts, truncated at its text's start."""
        rows = np.stack([np.roll(self.symbols[0], lag) for lag in range(width)])
        for lag in range(2, width):
            rows[lag] *= (rows[lag - 1] != END_SYMBOL) & (rows[lag - 1] != NO_SYMBOL)
        return Runs(rows, self.spelt, self.values)

    def comparable(self, back: int, indices: np.ndarray) -> np.ndarray:
        """Return the symbol `back` positions from the end of each selected n-gram.

        OOV words are re-encoded so that equal tokens have equal symbols.
        """
        symbols = self.symbols[back].take(indices)
        oov_indices = np.flatnonzero(symbols < 0)
        symbols[oov_indices] = (
            ~self.spelt.take(~symbols[oov_indices])
            .dictionary_encode()
            .indices.to_numpy()
        )
        return symbols

    def suffixes(self) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
        """Yield `(length, indices, suffix_ids, keys)` for each suffix length.

        `indices` selects the n-grams of at least that length, and `keys` has one key per suffix ID.
        """
        indices = np.arange(len(self))
        suffix_ids = np.zeros(len(self), np.int64)
        for length, symbols in enumerate(self.symbols, 1):
            remaining = np.flatnonzero(symbols[indices] != NO_SYMBOL)
            indices = indices[remaining]
            suffix_ids, keys = pd.factorize(
                pair_keys(suffix_ids[remaining], symbols[indices])
            )
            yield length, indices, suffix_ids, keys

    def suffix_hashes(self) -> Iterator[np.ndarray]:
        """Yield every n-gram's suffix hash for each length. Hashes are stable across tasks."""
        hashes = np.uint64(0)
        hash_symbols = self.renaming(word_hashes(self.spelt))
        for symbols in self.symbols:
            hashes = _mix_hashes(hashes + hash_symbols(symbols))
            yield hashes

    def hashes(self, suffix_lengths: np.ndarray) -> np.ndarray:
        """Hash the last `suffix_lengths` tokens of each n-gram, matching `suffix_hashes`."""
        hash_symbols = self.renaming(word_hashes(self.spelt))
        hashes = _mix_hashes(hash_symbols(self.symbols[0]))
        for lag, symbols in enumerate(self.symbols[1:], 1):
            indices = np.flatnonzero(suffix_lengths > lag)
            hashes[indices] = _mix_hashes(
                hashes[indices] + hash_symbols(symbols[indices])
            )
        return hashes

    def renaming(self, oov_ids: np.ndarray) -> Callable[[np.ndarray], np.ndarray]:
        """Return a function that maps OOV symbols to `oov_ids` and leaves the others unchanged."""
        vocab_ids = np.arange(self.symbols.max(initial=0) + 1, dtype=oov_ids.dtype)
        lookup = np.append(oov_ids[::-1], vocab_ids)
        return lambda symbols: lookup.take(np.add(symbols, len(oov_ids), dtype=np.intp))


class _RunSegments:
    """N-grams laid out so that each segment between consecutive `starts` can be packed by slicing."""

    def __init__(self, runs: Runs, starts: np.ndarray):
        rows, columns = _spelt_word_indices(runs.symbols)
        self._letters, byte_offsets = as_bytes(
            runs.spelt.take(~runs.symbols[rows, columns])
        )
        self._symbols = np.maximum(runs.symbols, -1) + 1
        self._values = runs.values
        self._sizes = np.diff(byte_offsets).astype(np.int32)
        word_offsets = columns.searchsorted(starts)
        self._bounds = np.stack(
            [starts, word_offsets, byte_offsets[word_offsets]], 1
        ).tolist()
        self.n_runs = np.diff(starts)

    def __len__(self) -> int:
        return self._symbols.shape[1]

    def arrays(self, segment: int) -> tuple[np.ndarray, ...]:
        """Return a segment's arrays in the format that `Runs.unpack` expects."""
        run_slice, word_slice, byte_slice = map(
            slice, *self._bounds[segment : segment + 2]
        )
        oov_arrays = self._letters[byte_slice], self._sizes[word_slice]
        return self._symbols[:, run_slice], *oov_arrays, self._values[:, run_slice]


def partition_by_shard(
    parts: Iterable[tuple[Runs, np.ndarray]], n_shards: int
) -> Iterator[pa.RecordBatch]:
    """Hash-partition n-grams into record batches with the `SHARDED_RUNS` schema.

    Each part pairs n-grams with the number of trailing tokens to use as their shard key. Parts are
    sorted while still in the CPU cache, then several are combined into one payload per shard.
    """

    def sort_by_shard(runs: Runs, key_lengths: np.ndarray) -> _RunSegments:
        shards = _scale_to_range(runs.hashes(key_lengths), n_shards)
        order = np.argsort(shards.astype(np.min_scalar_type(n_shards)), kind="stable")
        return _RunSegments(
            runs.take(order),
            lengths_to_offsets(np.bincount(shards, minlength=n_shards)),
        )

    for block in group_into_blocks(sort_by_shard(*part) for part in parts):
        used_shards = np.flatnonzero(sum(part.n_runs for part in block))
        payloads = [
            pack_arrays(*_concat_parts(part.arrays(shard) for part in block))
            for shard in used_shards
        ]
        block.clear()
        yield pa.record_batch(
            {"shard": used_shards, "runs": pa.array(payloads, pa.binary())}
        )


def group_into_blocks[T: Sized](
    parts: Iterable[T], size: int | None = None
) -> Iterator[list[T]]:
    """Group parts into lists of about `size` entries, by default enough to split by shard."""
    pending = []
    for part in parts:
        pending.append(part)
        if sum(map(len, pending)) >= (size or RUNS_PER_SHARD):
            yield pending
            pending = []
    if pending:
        yield pending


@dataclass(frozen=True)
class Alphabet:
    """The vocabulary shared by all tasks, with token IDs from 1. OOV words are stored as bytes."""

    tokens: pa.Array

    @classmethod
    def of(cls, words: Iterable[bytes]) -> "Alphabet":
        """Build a vocabulary of `END` followed by the given words."""
        return cls(pa.array([END, *words], pa.large_binary()))

    def stream(self, texts: pa.Array) -> tuple[Runs, np.ndarray]:
        """Return the result of `split_tokens` with the tokens encoded as unigrams of value 1."""
        tokens, n_tokens = split_tokens(texts)
        symbols, oov_words = self._symbols(tokens)
        return (
            Runs(symbols[None], oov_words, np.ones((1, len(symbols)), np.uint8)),
            n_tokens,
        )

    def spell(self, runs: Runs, length: int) -> pa.Array:
        """Decode n-grams of the same length to space-separated byte strings."""
        tokens = pa.concat_arrays([self.tokens, runs.spelt])
        symbols = runs.symbols[:length][::-1]
        columns = map(
            tokens.take, np.where(symbols < 0, len(self.tokens) + ~symbols, symbols - 1)
        )
        return pc.binary_join_element_wise(*columns, pa.scalar(b" ", tokens.type)).cast(
            pa.binary()
        )

    def parse(self, ngram_strings: pa.Array, values: np.ndarray, width: int) -> Runs:
        """Encode space-separated n-grams of any length up to `width`. Inverse of `spell`."""
        token_lists = pc.split_pattern(ngram_strings.cast(pa.large_binary()), b" ")
        symbols, oov_words = self._symbols(token_lists.flatten())
        lengths = token_lists.value_lengths().to_numpy()
        last_indices = lengths_to_offsets(lengths)[1:] - 1
        rows = [
            symbols.take(last_indices - lag, mode="clip") * (lengths > lag)
            for lag in range(width)
        ]
        return Runs(np.stack(rows), oov_words, values)

    def _symbols(self, tokens: pa.Array) -> tuple[np.ndarray, pa.Array]:
        tokens = tokens.cast(self.tokens.type)
        symbols = pc.index_in(tokens, self.tokens).fill_null(-1).to_numpy() + 1
        oov_indices = np.flatnonzero(symbols == NO_SYMBOL)
        symbols[oov_indices] = ~np.arange(len(oov_indices))
        return symbols, tokens.take(oov_indices)


@dataclass(frozen=True)
class RunIndex:
    """An index of n-grams and all their suffixes, with IDs ordered by length (0 is the empty one).

    For each ID, `lengths` holds its length and `sums` the total of its own and its suffixes' values.
    """

    spelt: pa.Array
    keys: tuple[pd.Index, ...]
    lengths: np.ndarray
    sums: np.ndarray

    @classmethod
    def of(cls, runs: Runs) -> "RunIndex":
        """Build the index. Suffixes that are not themselves in `runs` add nothing to `sums`."""
        key_indexes = []
        sums = [np.zeros((len(runs.values), 1))]
        lengths = runs.lengths()
        runs, prev_ids = runs.unified(), np.zeros(len(runs), np.int64)
        for length, indices, suffix_ids, keys in runs.suffixes():
            parents, complete = np.empty(len(keys), np.int64), np.flatnonzero(
                lengths[indices] == length
            )
            parents[suffix_ids], prev_ids[indices] = prev_ids[indices], suffix_ids
            level_sums = [
                np.bincount(suffix_ids[complete], row[indices[complete]], len(keys))
                for row in runs.values
            ]
            key_indexes.append(pd.Index(keys))
            sums.append(sums[-1].take(parents, 1) + level_sums)
        depths = np.arange(len(sums), dtype=np.int16).repeat(
            [level.shape[1] for level in sums]
        )
        return cls(runs.spelt, tuple(key_indexes), depths, np.hstack(sums))

    def look_up(self, runs: Runs) -> np.ndarray:
        """Return the ID of each n-gram's longest suffix in the index."""
        oov_ids = (
            pc.index_in(runs.spelt, self.spelt).fill_null(len(self.spelt)).to_numpy()
        )
        remap_symbols = runs.renaming(~oov_ids)
        match_ids = np.zeros(len(runs), np.int64)
        level_offset = 1
        indices = np.arange(len(runs))
        suffix_ids = np.zeros(len(runs), np.int64)
        for row, keys in zip(runs.symbols, self.keys):
            suffix_ids = keys.get_indexer(
                pair_keys(suffix_ids, remap_symbols(row.take(indices)))
            )
            hits = np.flatnonzero(suffix_ids >= 0)
            indices = indices.take(hits)
            suffix_ids = suffix_ids.take(hits)
            match_ids[indices] = level_offset + suffix_ids
            level_offset += len(keys)
        return match_ids


@dataclass(frozen=True)
class RunSieve:
    """A single-hash Bloom filter over a table's n-grams, to avoid shuffling ones that cannot match.

    Its size is capped at the broadcast limit, beyond which more n-grams mean more false positives.
    """

    bits: np.ndarray

    @classmethod
    def of(
        cls,
        df: DataFrame,
        n_runs: int,
        read_runs: Callable[[Iterator[pa.RecordBatch]], Iterator[Runs]],
    ) -> "RunSieve":
        """Build a filter for the `n_runs` n-grams that `read_runs` reads from the batches of `df`."""
        n_bytes = max(1, min(n_runs, broadcast_limit(df.sparkSession)))
        starts = np.arange(0, 8 * n_bytes, _SEGMENT_BITS)

        def emit_bit_positions(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for hashes in group_into_blocks(
                runs.hashes(runs.lengths()) for runs in read_runs(batches)
            ):
                positions = np.sort(
                    _scale_to_range(np.concatenate(hashes), 8 * n_bytes)
                )
                offsets = np.append(positions.searchsorted(starts), len(positions))
                segment_positions = as_lists(
                    (positions % _SEGMENT_BITS).astype(np.int32), offsets
                )
                yield pa.record_batch({"start": starts, "bits": segment_positions})

        def build_bitmap(segment: pa.Table) -> pa.Table:
            is_set = np.zeros(_SEGMENT_BITS, bool)
            is_set[pc.list_flatten(segment["bits"]).to_numpy()] = True
            packed = np.packbits(is_set, bitorder="little").tobytes()
            return pa.table({"start": segment["start"][:1], "bits": [packed]})

        segments_df = df.mapInArrow(emit_bit_positions, "start long, bits array<int>")
        bitmaps = (
            segments_df.groupBy("start")
            .applyInArrow(build_bitmap, "start long, bits binary")
            .toArrow()
        )
        bits = b"".join(bitmaps.sort_by("start")["bits"].to_pylist())[:n_bytes]
        return cls(np.frombuffer(bits or bytes(1), np.uint8))

    def sift(self, runs: Runs, n_resolved: np.ndarray | int) -> Runs:
        """Truncate each n-gram just short of the first suffix that the filter rejects.

        Suffixes of up to `n_resolved` tokens are not checked.
        """
        symbols = runs.symbols.copy()
        passes = np.ones(len(runs), bool)
        for lag, hashes in enumerate(runs.suffix_hashes()):
            indices = np.flatnonzero(passes & (lag >= n_resolved))
            bit = _scale_to_range(hashes.take(indices), 8 * len(self.bits))
            passes[indices] = (
                self.bits.take(bit >> 3) >> (bit.astype(np.uint8) & 7) & 1
            ).view(bool)
            symbols[lag] *= passes
        return Runs(symbols, runs.spelt, runs.values)


def pack_arrays(*arrays: np.ndarray) -> bytes:
    """Serialise numeric arrays into a single compressed payload."""
    return pickle.dumps([_compress_array(array) for array in arrays])


def unpack_arrays(pack: pa.Scalar) -> list[np.ndarray]:
    """Deserialise a payload produced by `pack_arrays`."""
    return [_decompress_array(*array) for array in pickle.loads(pack.as_py())]


def pair_keys(ids: np.ndarray, symbols: np.ndarray) -> np.ndarray:
    """Return a unique key for each (ID, symbol) pair.

    The odd multiplier spreads the keys over a hash table while keeping them distinct.
    """
    keys = ((ids << 32) + symbols).view(np.uint64)
    keys *= GOLDEN
    return keys


def _mix_hashes(hashes: np.ndarray) -> np.ndarray:
    hashes *= GOLDEN
    hashes ^= hashes >> np.uint64(32)
    return hashes


def _scale_to_range(hashes: np.ndarray, limit: int) -> np.ndarray:
    """Map hashes to `[0, limit)` by multiply-shift, which is cheaper than modulo."""
    scaled = hashes >> np.uint64(32)
    scaled *= np.uint64(limit)
    scaled >>= np.uint64(32)
    return scaled.view(np.int64)


def _spelt_word_indices(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the row and column indices of all OOV symbols, ordered by n-gram."""
    flat_indices = np.flatnonzero(np.stack(list(symbols < 0), 1))
    columns = flat_indices // len(symbols)
    return flat_indices - columns * len(symbols), columns


def _concat_parts(parts: Iterable[Sequence[np.ndarray]]) -> list[np.ndarray]:
    return [np.concatenate(arrays, -1) for arrays in zip(*parts)]


def _compress_array(array: np.ndarray) -> tuple[bytes, str, int | None, str, tuple]:
    """Compress an array with zstd, byte-shuffling it first for a better compression ratio.

    Non-negative signed integer arrays are downcast to the smallest dtype that fits, after delta
    encoding if they are int64 and non-decreasing.
    """
    flat, first = array.ravel(), None
    if array.dtype.kind == "i" and len(flat) and flat.min() >= 0:
        if array.dtype == np.int64 and (flat[1:] >= flat[:-1]).all():
            flat, first = flat - np.concatenate([flat[:1], flat[:-1]]), int(flat[0])
        flat = flat.astype(np.min_scalar_type(flat.max()))
    planes = flat.view(np.uint8).reshape(-1, flat.itemsize).T
    data = pa.compress(planes.copy().ravel(), "zstd", asbytes=True)
    return data, flat.dtype.str, first, array.dtype.str, array.shape


def _decompress_array(
    data: bytes, stored_dtype: str, first: int | None, dtype: str, shape: tuple
) -> np.ndarray:
    flat = np.empty(shape, stored_dtype).ravel()
    decompressed = np.frombuffer(
        pa.decompress(data, flat.nbytes, "zstd", asbytes=True), np.uint8
    )
    for byte, plane in enumerate(decompressed.reshape(flat.itemsize, len(flat))):
        flat.view(np.uint8)[byte :: flat.itemsize] = plane
    flat = flat.astype(dtype, copy=False)
    return (flat if first is None else flat.cumsum() + first).reshape(shape)
