"""Document fingerprinting by winnowing (Schleimer, Wilkerson and Aiken, 2003)."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsloom.llm.batches import (
    GOLDEN,
    as_lists,
    code_points,
    map_texts,
    mix64,
    lengths_to_offsets,
)
from newsloom.operators.joins import Lookup
from newsloom.session import materialise

FINGERPRINT = "struct<hashes: array<long>, positions: array<int>>"
# Long texts are processed in overlapping chunks of this many windows.
WINDOWS_PER_STEP = 2**15


@dataclass(frozen=True)
class Winnowing:
    """Hash every character `k`-gram and select the minimum of every `window` consecutive hashes.

    Ties go to the rightmost hash. Two texts sharing a substring of `guarantee` characters select
    the same hash at the same offset within it. Substrings shorter than `k` are never matched.

    A null or empty text has an empty fingerprint. A text shorter than `k` is hashed whole, and one
    shorter than `guarantee` is a single window. Long texts are never truncated.
    """

    k: int = 20
    window: int = 31

    def __post_init__(self):
        if min(self.k, self.window) < 1:
            raise ValueError("k and window must be at least 1")

    @property
    def guarantee(self) -> int:
        """The minimum length at which a shared substring is guaranteed to be detected."""
        return self.k + self.window - 1

    def fingerprint(self, text: Column | str) -> Column:
        """Return the selected `hashes` and their ascending, zero-based code point `positions`."""
        return map_texts(text, self._fingerprints, FINGERPRINT)

    def compare(self, docs: DataFrame, *other_cols: str) -> DataFrame:
        """Add or replace the `fingerprint` of `text`, and compare it with other text columns.

        Each other column gets `NAME_fingerprint` and `NAME_likeness` (Jaccard similarity, 0 to 1).
        """
        new_cols = {"fingerprint": self.fingerprint("text")}
        for name, fingerprint in zip(other_cols, map(self.fingerprint, other_cols)):
            new_cols[f"{name}_fingerprint"] = fingerprint
            new_cols[f"{name}_likeness"] = jaccard_similarity(
                new_cols["fingerprint"], fingerprint
            )
        return docs.withColumns(new_cols)

    def reused_passages(self, docs: DataFrame) -> DataFrame:
        """Return `(doc_id, position, source_id, source_position)` for reused passages.

        Each selected hash is matched to its first occurrence in the document with the smallest id,
        so a widely shared passage yields rows per document rather than per pair. Rows with a null
        id are skipped, duplicate rows produce duplicate results, and other columns are ignored.
        """
        fingerprints = docs.filter(F.isnotnull("doc_id")).select(
            "doc_id", self.fingerprint("text").alias("kept")
        )
        entries = F.inline(F.arrays_zip("kept.hashes", "kept.positions")).alias(
            "hash", "position"
        )
        postings = materialise(fingerprints).select("doc_id", entries)
        sources = postings.groupBy("hash").agg(
            F.min(F.struct("doc_id", "position")).alias("source"),
            F.count("*").alias("n_uses"),
        )
        repeated_hashes = Lookup.computed(
            sources.filter("n_uses > 1"), "hash", uses="n_uses"
        )
        reused = repeated_hashes.join(postings).filter(
            F.col("doc_id") > F.col("source.doc_id")
        )
        return reused.selectExpr(
            "doc_id",
            "position",
            "source.doc_id AS source_id",
            "source.position AS source_position",
        )

    def gram_hashes(self, text: str) -> np.ndarray:
        """Return the rolling hash of every k-gram. The text must be non-empty and fit in one chunk.

        Each hash is a polynomial mod 2**64: a difference of prefix sums divided by its first power.
        """
        powers, inverse_powers = self._powers
        k = min(self.k, len(text))
        sums = np.zeros(len(text) + 1, np.uint64)
        np.cumsum((code_points(text) + 1) * powers[: len(text)], out=sums[1:])
        return mix64((sums[k:] - sums[:-k]) * inverse_powers[: len(text) - k + 1]).view(
            np.int64
        )

    def winnow(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Return the selected hashes of a single text and their positions."""
        selected = [np.empty(0, np.int64)]
        positions = [np.empty(0, np.int64)]
        last_pos = -1
        for start in range(
            0, max(len(text) - self.guarantee + 1, bool(text)), WINDOWS_PER_STEP
        ):
            hashes = self.gram_hashes(
                text[start : start + WINDOWS_PER_STEP + self.guarantee - 1]
            )
            min_idx = window_minima(hashes, min(self.window, len(hashes)))
            new_idx = min_idx[min_idx > last_pos - start]
            last_pos = start + min_idx[-1]
            selected.append(hashes[new_idx])
            positions.append(start + new_idx)
        return np.concatenate(selected), np.concatenate(positions)

    def _fingerprints(self, texts: pa.Array) -> pa.Array:
        hashes, positions = zip(*map(self.winnow, texts.to_pylist()))
        offsets = lengths_to_offsets([len(text_hashes) for text_hashes in hashes])
        fields = np.concatenate(hashes), np.concatenate(positions).astype(np.int32)
        list_arrays = [as_lists(values, offsets) for values in fields]
        return pa.StructArray.from_arrays(list_arrays, ["hashes", "positions"])

    @cached_property
    def _powers(self) -> list[np.ndarray]:
        bases = GOLDEN, pow(int(GOLDEN), -1, 2**64)
        length = WINDOWS_PER_STEP + self.guarantee
        return [np.cumprod(np.full(length, base, np.uint64)) for base in bases]


def window_minima(hashes: np.ndarray, window: int) -> np.ndarray:
    """Return the sorted positions that hold the rightmost minimum of any sliding window.

    The selection changes only when a hash no greater than the minimum enters the window, or when
    the minimum leaves it. Only the latter requires rescanning the whole window.
    """
    minima, span = hashes, 1
    while span < window:
        step = min(span, window - span)
        minima = np.minimum(minima[:-step], minima[step:])
        span = span + step
    incoming_idx = np.flatnonzero(hashes[window:] <= minima[:-1]) + window
    window_ends = (
        np.concatenate([[-1], np.flatnonzero(minima[1:] > minima[:-1])]) + window
    )
    rescanned_idx = window_ends - hashes[
        window_ends[:, None] - np.arange(window)
    ].argmin(axis=1)
    return np.sort(np.concatenate([incoming_idx, rescanned_idx]))


def jaccard_similarity(left: Column, right: Column) -> Column:
    """Return the Jaccard similarity of two fingerprints' hash sets, or 1 if both are empty."""
    hashes = left["hashes"], right["hashes"]
    similarity = F.try_divide(
        F.size(F.array_intersect(*hashes)), F.size(F.array_union(*hashes))
    )
    return F.coalesce(similarity, F.lit(1.0))


def digest(fingerprint: Column | str) -> Column:
    """Return the SHA-256 hex digest of a fingerprint's hashes and positions."""
    return F.sha2(F.to_json(fingerprint), 256)
