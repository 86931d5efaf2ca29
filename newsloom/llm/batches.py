"""Utilities for processing text within tasks as flat NumPy arrays, a few megabytes at a time.

A ragged array is a pair of flattened values and `offsets`, which has `n_rows + 1` entries.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

from newsloom.llm.documents import null_to_empty

SLICE_BYTES = 2 * 2**20
WHITE_SPACE = b" \t\n\v\f\r"
# Lookup table from byte value to class. A word is a run of bytes of the same nonzero class.
BETWEEN_SPACES = bytes(byte not in WHITE_SPACE for byte in range(256))
# The odd number nearest to 2**64 divided by the golden ratio.
GOLDEN = np.uint64(0x9E3779B97F4A7C15)


def map_texts(
    text: Column | str,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    slice_bytes: int | None = None,
) -> Column:
    """Apply `func` to slices of a text column in an Arrow UDF, treating nulls as empty strings."""

    @F.arrow_udf(return_type)
    def map_slices(texts: pa.Array) -> pa.Array:
        results = pa.concat_arrays(
            [func(chunk) for chunk in slice_by_bytes(texts, slice_bytes)]
        )
        # Spark reuses the worker for later tasks, and the JVM may need the memory in the meantime.
        pa.default_memory_pool().release_unused()
        return results

    return map_slices(null_to_empty(text))


def slice_by_bytes(
    texts: pa.Array, slice_bytes: int | None = None
) -> Iterator[pa.Array]:
    """Yield slices of whole texts, each at most `slice_bytes` plus the size of its last text."""
    starts = lengths_to_offsets(pc.binary_length(texts).to_numpy())[:-1]
    boundaries = np.flatnonzero(np.diff(starts // (slice_bytes or SLICE_BYTES))) + 1
    for start, end in pairwise([0, *boundaries, len(texts)]):
        yield texts[start:end]


def iter_text_slices(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Array]:
    """Yield text slices from record batches that have a single non-null text column."""
    for batch in batches:
        yield from slice_by_bytes(batch.column(0))


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Convert row lengths to ragged array offsets."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def parent_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def positions_in_row(offsets: np.ndarray) -> np.ndarray:
    """Return the position of each value within its row."""
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], np.diff(offsets))


def as_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of a string or binary array as a ragged byte array."""
    binary = texts.cast(pa.large_binary())
    _, offset_buffer, data = binary.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(binary) + 1, 8 * binary.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def as_binaries(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Return a zero-copy view of a ragged array as an Arrow binary array."""
    buffers = [None, pa.py_buffer(offsets * values.itemsize), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def as_lists(values: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Convert a ragged array to an Arrow list array."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


def code_points(text: str) -> np.ndarray:
    """Return the Unicode code points of a string."""
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def byte_classes(data: np.ndarray, class_table: bytes) -> np.ndarray:
    """Map each byte to its class using a 256-entry lookup table."""
    return np.frombuffer(data.tobytes().translate(class_table), np.uint8)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser to unsigned 64-bit integers."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def word_hashes(words: pa.Array) -> np.ndarray:
    """Hash all bytes of each word. Words of up to 16 bytes are read as two 64-bit integers."""
    data, offsets = as_bytes(words)
    padded = np.append(data, np.zeros(16, np.uint8))
    sizes = np.diff(offsets)
    uint64_view = np.ndarray(len(data) + 9, "<u8", padded, strides=(1,))
    masks = np.array([256**n - 1 for n in range(9)], np.uint64)
    hashes = sizes.astype(np.uint64) * GOLDEN
    for start in (0, 8):
        hashes = mix64(
            hashes
            + (uint64_view[offsets[:-1] + start] & masks[(sizes - start).clip(0, 8)])
        )
    long_indices = np.flatnonzero(sizes > 16)
    long_words = words.take(long_indices).to_numpy(zero_copy_only=False)
    hashes[long_indices] = np.fromiter(
        map(xxhash.xxh3_64_intdigest, long_words), np.uint64, len(long_indices)
    )
    return hashes


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded tokens, stored as a ragged array of `codes` indexing `vocabulary`."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, class_table: bytes = BETWEEN_SPACES) -> "Words":
        """Lowercase ASCII letters and tokenise at byte class boundaries."""
        data, offsets = as_bytes(pc.ascii_lower(texts))
        classes = byte_classes(data, class_table)
        is_boundary = np.empty(len(data) + 1, bool)
        is_boundary[1:-1] = classes[1:] != classes[:-1]
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        word_runs = np.flatnonzero(classes[boundaries[:-1]] != 0)
        words = as_binaries(data, boundaries).take(word_runs).dictionary_encode()
        return cls(
            words.dictionary,
            words.indices.to_numpy(),
            boundaries[word_runs].searchsorted(offsets),
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash for each word."""
        vocab_hashes = map(
            xxhash.xxh3_64_intdigest, self.vocabulary.to_numpy(zero_copy_only=False)
        )
        return np.fromiter(vocab_hashes, np.uint64, len(self.vocabulary))[self.codes]
