"""Nearest-neighbour search by cosine similarity. Only candidate matches are emitted as rows.

Queries and items are DataFrames with a unique `id` and an `embedding`. If both also have a `group`,
a query never matches an item in the same group. All-zero embeddings are ignored. The caller chooses
between exact and approximate search; the choice never depends on data size.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsloom.functions.blocks import RANK_SCALE, Block, top_k_matches, match_schema
from newsloom.functions.vectors import is_nonzero, l2_normalise
from newsloom.operators.cell_index import CellIndex
from newsloom.operators.joins import broadcast_limit
from newsloom.operators.ranking import desc_rounded, get_top_k_per_key
from newsloom.session import (
    create_dataframe,
    materialise_with_metrics,
    get_shuffle_partitions,
)

# Maximum number of points per side (queries and items) that one task compares.
TILE_POINTS = 32_000
N_PROBES = 16


class ExactSearch:
    """Brute-force search with queries that are prepared once and reused across item DataFrames.

    If the queries fit the broadcast limit, they are broadcast and the items are scanned without a
    shuffle. Otherwise each query block is compared with each item block. The results are the same.
    """

    def __init__(self, queries: DataFrame):
        row_bytes = (
            8 * F.size("vector") + F.octet_length(F.col("id").cast("string")) + 16
        )
        metrics = F.count("*"), F.coalesce(F.sum(row_bytes), F.lit(0))
        points = _points(queries, "query")
        self._queries, self._n_queries, n_bytes = materialise_with_metrics(
            points, *metrics
        )
        spark, self._shared = queries.sparkSession, None
        if n_bytes <= broadcast_limit(spark):
            self._shared = spark.sparkContext.broadcast(self._queries.toArrow())

    def nearest(self, items: DataFrame, k: int) -> DataFrame:
        """Return the `k` nearest items per query as `(query_id, place, item_id, similarity)`.

        Similarities are compared at nine decimal places, and ties go to the lower id.
        """
        return _best(self._matches(_points(items, "item"), k, -np.inf), k)

    def similar(self, items: DataFrame, min_similarity: float) -> DataFrame:
        """Return `(query_id, item_id, similarity)` for all pairs at or above `min_similarity`.

        Similarities are compared at nine decimal places.
        """
        threshold = np.rint(min_similarity * RANK_SCALE).item()
        return self._matches(_points(items, "item"), None, threshold)

    def _matches(self, items: DataFrame, k: int | None, threshold: float) -> DataFrame:
        if not self._n_queries:
            return create_dataframe(
                items.sparkSession, [], match_schema(self._queries, items)
            )
        return (
            self._scan(items, k, threshold)
            if self._shared
            else self._tiles(items, k, threshold)
        )

    def _scan(self, items: DataFrame, k: int | None, threshold: float) -> DataFrame:
        queries_bc = self._shared

        def scan_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            query_block = Block.of(queries_bc.value)
            thresholds = np.full(len(query_block.ids), threshold)
            for batch in filter(len, batches):
                item_block = pa.Table.from_batches([batch])
                item_block = Block.of(item_block.sort_by("id") if k else item_block)
                matches = top_k_matches(query_block, item_block, thresholds, k)
                if k:
                    thresholds = np.maximum(
                        thresholds, matches.floors(len(thresholds), k)
                    )
                yield from matches.table(query_block, item_block).to_batches()

        return items.mapInArrow(scan_partition, match_schema(self._queries, items))

    def _tiles(self, items: DataFrame, k: int | None, threshold: float) -> DataFrame:
        def compare_blocks(query_table: pa.Table, item_table: pa.Table) -> pa.Table:
            left = Block.of(query_table)
            right = Block.of(item_table.sort_by("id") if k else item_table)
            return top_k_matches(
                left, right, np.full(len(query_table), threshold), k
            ).table(left, right)

        def group_by_tile(points: DataFrame, block_col: str, other_block_col: str):
            block_id = F.pmod(F.hash("id"), F.lit(n_blocks[block_col]))
            other_block_ids = F.explode(
                F.sequence(F.lit(0), F.lit(n_blocks[other_block_col] - 1))
            )
            # Re-alias columns to avoid ambiguity when queries and items share a source DataFrame.
            aliased = points.toDF(*points.columns)
            return aliased.select(
                "*", block_id.alias(block_col), other_block_ids.alias(other_block_col)
            ).groupBy(*n_blocks)

        items, n_items = materialise_with_metrics(items, F.count("*"))
        min_blocks = math.isqrt(get_shuffle_partitions(items.sparkSession))
        sizes = {"query_block": self._n_queries, "item_block": n_items}
        n_blocks = {
            name: max(min_blocks, math.ceil(n / TILE_POINTS))
            for name, n in sizes.items()
        }
        tiles = group_by_tile(self._queries, *n_blocks).cogroup(
            group_by_tile(items, *reversed(n_blocks))
        )
        return tiles.applyInArrow(compare_blocks, match_schema(self._queries, items))


def find_approx_neighbours(
    points: DataFrame, k: int, n_probes: int | None = N_PROBES
) -> DataFrame:
    """Return each point's `k` nearest other points as `(query_id, place, item_id, similarity)`.

    Each point probes `n_probes` cells of a `CellIndex`, which may miss a few percent of neighbours.
    With `n_probes=None` the search is exact, has quadratic cost and reads the points twice.
    """
    if n_probes is None:
        return ExactSearch(points).nearest(points, k)
    items, n_points = materialise_with_metrics(_points(points, "item"), F.count("*"))
    if not n_points:
        return _best(
            create_dataframe(points.sparkSession, [], match_schema(items, items)), k
        )
    return _best(CellIndex(items, n_points, k, n_probes).matches(), k)


def _points(rows: DataFrame, side: str) -> DataFrame:
    group = (
        F.xxhash64("group")
        if "group" in rows.columns
        else F.xxhash64(F.lit(side), "id")
    )
    vector = l2_normalise(F.col("embedding"))
    return rows.filter(is_nonzero("embedding")).select(
        "id", vector.alias("vector"), group.alias("group")
    )


def _best(matches: DataFrame, k: int) -> DataFrame:
    top_k = get_top_k_per_key(
        matches, ["query_id"], [desc_rounded("similarity"), "item_id"], k
    )
    return top_k.select("query_id", "place", "item_id", "similarity")
