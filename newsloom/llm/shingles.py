"""Word shingle sets: min-max hash signatures, bitmap sketches and exact Jaccard similarity."""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

from newsloom.llm.batches import GOLDEN, Words, as_lists, map_texts, mix64

SIGNATURE = "struct<n_shingles: long, set_digest: binary, buckets: array<long>>"
SHINGLES_PER_BATCH = 1_024
SKETCH_BITS_PER_SHINGLE = 4


@dataclass(frozen=True)
class Similarity:
    """Near-duplicate detection by Jaccard similarity of `n_words`-word shingle sets.

    Texts are ASCII-lowercased and split on ASCII whitespace. A text shorter than `n_words` has one
    shingle, and a text without words has none. Two texts are near duplicates if their similarity is
    at least `threshold`. The number of LSH bands is chosen so that a pair at the threshold shares no
    bucket with probability below `miss_rate`; more similar pairs are missed far less often.
    """

    n_words: int = 5
    threshold: float = 0.8
    band_width: int = 6
    miss_rate: float = 1e-6
    seed: int = 0

    def __post_init__(self):
        if not 0 < self.threshold <= 1 or min(self.n_words, self.band_width) < 1:
            raise ValueError(
                "need a threshold in (0, 1], and at least one word and row per band"
            )

    @property
    def n_bands(self) -> int:
        """The number of LSH bands. Always even: each permutation group gives a min and a max band."""
        miss_per_band = max(1 - self.threshold**self.band_width, self.miss_rate)
        return 2 * math.ceil(math.log(self.miss_rate) / math.log(miss_per_band) / 2)

    def reached_by(self, intersection_size, union_size):
        """Check whether the Jaccard similarity meets the threshold, using exact arithmetic."""
        return (
            intersection_size * self._threshold.denominator
            >= union_size * self._threshold.numerator
        )

    def signature(self, text: Column | str) -> Column:
        """Return the shingle set's size, its 128-bit digest and the LSH bucket for each band."""
        return map_texts(text, self._signatures, SIGNATURE)

    def sketch(self, text: Column | str) -> Column:
        """Return a bitmap of power-of-two length in which each shingle flips one bit.

        Shared shingles cancel out, so the Hamming distance between two sketches is a lower bound on
        the size of the sets' symmetric difference (Sandes, Teodoro and Melo, 2020). See
        `fold_sketch` for comparing sketches of different lengths.
        """
        return map_texts(text, self._sketches, "binary")

    def hashes(self, text: Column | str) -> Column:
        """Return the distinct hashes of the text's shingles."""
        return map_texts(text, self._hash_lists, "array<long>")

    def confirms(self, left_col: str, right_col: str) -> Column:
        """Verify a near-duplicate pair on its exact shingle sets. Both texts must contain words."""

        @F.arrow_udf("boolean")
        def is_near_duplicate(left_texts: pa.Array, right_texts: pa.Array) -> pa.Array:
            pairs = zip(
                map(self._exact_set, left_texts), map(self._exact_set, right_texts)
            )
            sizes = ((len(a & b), len(a) + len(b)) for a, b in pairs)
            return pa.array(
                [self.reached_by(shared, total - shared) for shared, total in sizes],
                pa.bool_(),
            )

        return is_near_duplicate(left_col, right_col)

    def hash_sets(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield the sorted, distinct 64-bit shingle hashes of each text."""
        words = Words.of(texts)
        word_hashes = words.hashes()
        for start, end in pairwise(words.offsets):
            width = max(min(self.n_words, end - start), 1)
            n_shingles = end - start - width + 1
            hashes = word_hashes[start : start + n_shingles]
            for offset in range(start + 1, start + width):
                hashes = hashes * GOLDEN + word_hashes[offset : offset + n_shingles]
            hashes = np.sort(mix64(hashes))
            yield np.append(hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]])

    def extremes(self, hashes: np.ndarray) -> np.ndarray:
        """Return the minimum hash under each permutation, followed by the maximum under each.

        Two sets agree on either value with probability equal to their Jaccard similarity. Each
        permutation therefore gives two estimates, with slightly lower variance than independent
        ones (Ji et al., 2013).
        """
        multipliers, increments = self._permutations
        minima = np.full(len(multipliers), 2**32 - 1, np.uint32)
        maxima = np.zeros(len(multipliers), "u4")
        for start in range(0, len(hashes), SHINGLES_PER_BATCH):
            permuted = multipliers * hashes[start : start + SHINGLES_PER_BATCH].astype(
                np.uint32
            )
            permuted += increments
            minima = np.minimum(minima, permuted.min(axis=1))
            maxima = np.maximum(maxima, permuted.max(axis=1))
        return np.append(minima, maxima)

    def _signatures(self, texts: pa.Array) -> pa.Array:
        hash_sets = list(self.hash_sets(texts))
        bands = np.array(list(map(self.extremes, hash_sets))).reshape(
            len(hash_sets), self.n_bands, -1
        )
        buckets = np.arange(self.n_bands, dtype=np.uint64)
        for row in range(self.band_width):
            buckets = mix64(buckets * GOLDEN + bands[:, :, row])
        offsets = np.arange(len(hash_sets) + 1) * self.n_bands
        fields = {
            "n_shingles": pa.array(map(len, hash_sets), pa.int64()),
            "set_digest": pa.array(map(xxhash.xxh3_128_digest, hash_sets), pa.binary()),
            "buckets": as_lists(buckets.view("i8").ravel(), offsets),
        }
        return pa.StructArray.from_arrays(list(fields.values()), list(fields))

    def _sketches(self, texts: pa.Array) -> pa.Array:
        def build_sketch(hashes: np.ndarray) -> bytes:
            n_bits = max(256, 1 << (SKETCH_BITS_PER_SHINGLE * len(hashes)).bit_length())
            flip_counts = np.bincount(
                hashes.view(np.int64) & (n_bits - 1), minlength=n_bits
            )
            return np.packbits(flip_counts.astype(np.uint8) & 1).tobytes()

        return pa.array(map(build_sketch, self.hash_sets(texts)), pa.binary())

    def _hash_lists(self, texts: pa.Array) -> pa.Array:
        return pa.array(
            [hashes.view("i8") for hashes in self.hash_sets(texts)],
            pa.list_(pa.int64()),
        )

    def _exact_set(self, text: pa.StringScalar) -> set[tuple[bytes, ...]]:
        words = text.as_py().encode().lower().split()
        return set(zip(*(words[i:] for i in range(min(self.n_words, len(words))))))

    @cached_property
    def _threshold(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(10_000)

    @cached_property
    def _permutations(self) -> tuple[np.ndarray, np.ndarray]:
        """Affine permutations mod 2**32 as (odd multipliers, increments), one per min-max pair."""
        shape = 2, self.n_bands * self.band_width // 2, 1
        multipliers, increments = np.random.default_rng(self.seed).integers(
            2**32, size=shape, dtype="u4"
        )
        return multipliers | 1, increments


def fold_sketch(sketch: bytes, n_bytes: int) -> np.ndarray:
    """XOR-fold a sketch to `n_bytes` (at most its own length) and return it as 64-bit words.

    The result equals the sketch of the same set built at that length.
    """
    return np.bitwise_xor.reduce(
        np.frombuffer(sketch, np.uint64).reshape(-1, n_bytes // 8)
    )
