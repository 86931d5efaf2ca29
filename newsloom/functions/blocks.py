"""Cosine similarity search between two bounded blocks of unit vectors, within a single task."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, StructType

from newsloom.functions.vectors import as_matrix

# Rank scores at nine decimal places so that floating-point summation order cannot break ties.
RANK_SCALE = 1e9
# Compute similarities in batches small enough to fit in the CPU cache.
_SIMILARITIES_PER_BATCH = 2**17


@dataclass(frozen=True)
class Block:
    """Points with an `id`, a unit `vector` and a `group`. Points in the same group never match."""

    ids: pa.Array
    vectors: np.ndarray
    groups: np.ndarray

    @classmethod
    def of(cls, points: pa.Table) -> "Block":
        """Build a block from an Arrow table with `id`, `vector` and `group` columns."""
        return cls(
            points["id"].combine_chunks(),
            as_matrix(points["vector"]),
            points["group"].to_numpy(),
        )


@dataclass(frozen=True)
class Matches:
    """Pairs of row indices into a query block and an item block, with their similarity."""

    queries: np.ndarray
    items: np.ndarray
    similarities: np.ndarray

    def floors(self, n_queries: int, k: int) -> np.ndarray:
        """Return each query's `k`-th best scaled score, the cutoff for matches in other blocks."""
        cutoffs = np.full(n_queries, np.inf)
        np.minimum.at(cutoffs, self.queries, np.rint(self.similarities * RANK_SCALE))
        # Subtract one because the same pair may differ by a rounding error in another block.
        return np.where(
            np.bincount(self.queries, minlength=n_queries) == k, cutoffs - 1, -np.inf
        )

    def table(self, queries: Block, items: Block) -> pa.Table:
        """Return the matches as an Arrow table of `(query_id, item_id, similarity)`."""
        ids = {
            "query_id": queries.ids.take(self.queries),
            "item_id": items.ids.take(self.items),
        }
        return pa.table({**ids, "similarity": self.similarities})


def match_schema(queries_df: DataFrame, items_df: DataFrame) -> StructType:
    """Return the schema of `Matches.table` for two DataFrames of points."""
    schema = StructType().add("query_id", queries_df.schema["id"].dataType)
    return schema.add("item_id", items_df.schema["id"].dataType).add(
        "similarity", DoubleType()
    )


def top_k_matches(
    queries: Block, items: Block, cutoffs: np.ndarray, k: int | None
) -> Matches:
    """Return each query's top `k` items scoring at least its cutoff, or all of them if `k` is None.

    A score is the similarity times `RANK_SCALE`, rounded. Ties go to the lower item index.
    """
    if not len(queries.ids) or not len(items.ids):
        return Matches(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))
    matches = []
    step = max(1, _SIMILARITIES_PER_BATCH // len(items.vectors))
    item_columns = np.ascontiguousarray(items.vectors.T)
    cutoffs = np.maximum(cutoffs, -2 * RANK_SCALE)
    for start in range(0, len(queries.vectors), step):
        similarities = queries.vectors[start : start + step] @ item_columns
        can_match = (
            np.rint(similarities.max(axis=1) * RANK_SCALE)
            >= cutoffs[start : start + step]
        )
        rows = start + np.flatnonzero(can_match)
        similarities = similarities[can_match]
        scores = np.rint(similarities * RANK_SCALE)
        scores[queries.groups[rows, None] == items.groups] = -np.inf
        if k is None:
            hit_rows, hit_items = np.nonzero(scores >= cutoffs[rows, None])
            matches.append(
                (rows[hit_rows], hit_items, similarities[hit_rows, hit_items])
            )
        for _ in range(k or 0):
            best_idx = np.arange(len(rows)), scores.argmax(axis=1)
            is_hit = scores[best_idx] >= cutoffs[rows]
            matches.append(
                (rows[is_hit], best_idx[1][is_hit], similarities[best_idx][is_hit])
            )
            scores[best_idx] = -np.inf
    return Matches(*map(np.concatenate, zip(*matches)))
