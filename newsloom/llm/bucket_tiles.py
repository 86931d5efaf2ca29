"""Search buckets that span multiple connected components for missing links between them."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsloom.llm.batches import lengths_to_offsets, positions_in_row
from newsloom.llm.shingles import Similarity, fold_sketch
from newsloom.operators.joins import Lookup


def multi_component_buckets(members: DataFrame) -> DataFrame:
    """Filter materialised `(bucket, node, root)` rows to buckets with more than one root.

    `n_inside` counts members of the bucket's most frequent root, `main_root`, and `n_outside`
    counts the rest.
    """
    root_counts = members.groupBy("bucket", "root").count()
    buckets = root_counts.groupBy("bucket").agg(
        F.max(F.struct("count", "root"))["root"].alias("main_root"),
        F.max("count").alias("n_inside"),
        (F.sum("count") - F.max("count")).alias("n_outside"),
        F.sum("count").alias("n_members"),
    )
    return Lookup.computed(
        buckets.filter("n_outside > 0"), "bucket", uses="n_members"
    ).join(members)


@dataclass(frozen=True)
class TileSearch:
    """Compares sketches in tiles (pairs of blocks) to split large buckets across tasks.

    Blocks in a bucket's main component are never compared with each other, so the cost of a large
    group of near-duplicates is linear in its size rather than quadratic.
    """

    similarity: Similarity
    block_size: int

    def likely_links(self, members: DataFrame, max_candidates: int) -> DataFrame:
        """Return `(bucket, node, other, has_more)` for cross-component pairs passing the sketch filter.

        Each node keeps its top `max_candidates` candidates per tile. `has_more` flags truncated
        results; a search with a higher limit finds the rest, unless they are linked by then.
        """
        n_outer, n_inner = (
            F.ceil(F.col(n) / self.block_size) for n in ("n_outside", "n_inside")
        )
        node_hash = F.xxhash64("bucket", "node")
        is_inside = F.col("root") == F.col("main_root")
        block = F.when(is_inside, n_outer + F.pmod(node_hash, n_inner)).otherwise(
            F.pmod(node_hash, n_outer)
        )
        n_partners = F.when(is_inside, n_outer).otherwise(n_outer + n_inner)
        partners = F.explode(F.sequence(F.lit(0), n_partners - 1)).alias("partner")
        fields = "bucket", "node", "root", "n_shingles", "sketch"
        tile = F.xxhash64(
            "bucket", F.least("block", "partner"), F.greatest("block", "partner")
        )
        tiled = members.select(*fields, block.alias("block"), partners).withColumn(
            "tile", tile
        )

        def search_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for tiles in _rebatch_by_tile(batches):
                yield from self._most_promising(tiles, max_candidates).to_batches()

        ordered = tiled.repartition("tile").sortWithinPartitions("tile", "n_shingles")
        return ordered.mapInArrow(
            search_partition, "bucket long, node long, other long, has_more boolean"
        )

    def _most_promising(self, tiles: pa.Table, max_candidates: int) -> pa.Table:
        rows, partners, distances = map(
            np.concatenate, zip(*self._hopeful_pairs(tiles))
        )
        n_candidates = np.bincount(rows)
        top_indices = np.lexsort([distances, rows])[
            positions_in_row(lengths_to_offsets(n_candidates)) < max_candidates
        ]
        pairs = tiles.select(["bucket", "node"]).take(rows[top_indices])
        pairs = pairs.append_column("other", tiles["node"].take(partners[top_indices]))
        return pairs.append_column(
            "has_more", pa.array(n_candidates[rows[top_indices]] > max_candidates)
        )

    def _hopeful_pairs(self, tiles: pa.Table) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield candidate row index pairs and a lower bound on their number of differing shingles.

        Each row is compared with successive rows in its tile until their shingle count is too large
        to meet the similarity threshold. The partner's sketch is folded to the row's sketch length.
        """
        columns = "tile", "root", "n_shingles", "block", "partner"
        tile, roots, sizes, blocks, partners = (
            tiles[column].to_numpy() for column in columns
        )
        lengths = pc.binary_length(tiles["sketch"]).to_numpy()
        meets_threshold = self.similarity.reached_by
        for n_bytes in np.unique(lengths):
            rows, step = np.flatnonzero(lengths == n_bytes), 0
            is_eligible = (lengths >= n_bytes) & meets_threshold(
                sizes[rows].max(), sizes
            )
            sketches, slots = (
                tiles["sketch"].filter(is_eligible).to_pylist(),
                np.cumsum(is_eligible) - 1,
            )
            bits = np.array([fold_sketch(sketch, n_bytes) for sketch in sketches])
            while len(rows):
                step += 1
                rows = rows[rows + step < len(tile)]
                rows = rows[tile[rows] == tile[rows + step]]
                rows = rows[meets_threshold(sizes[rows], sizes[rows + step])]
                left = rows[partners[rows] == blocks[rows + step]]
                left = left[roots[left] != roots[left + step]]
                distances = np.bitwise_count(
                    bits[slots[left]] ^ bits[slots[left + step]]
                ).sum(1, np.int64)
                total = sizes[left] + sizes[left + step]
                is_candidate = meets_threshold(total - distances, total + distances)
                yield left[is_candidate], left[is_candidate] + step, distances[
                    is_candidate
                ]


def _rebatch_by_tile(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rebatch input sorted by tile so that no tile is split across batches."""
    pending = []
    for batch in filter(len, batches):
        rows = pa.Table.from_batches([*pending, batch])
        last_tile_start = pc.index(rows["tile"], rows["tile"][-1]).as_py()
        pending = rows[last_tile_start:].to_batches()
        if last_tile_start:
            yield rows[:last_tile_start]
    if pending:
        yield pa.Table.from_batches(pending)
