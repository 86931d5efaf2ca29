"""Approximate nearest neighbour search within one set of points, at a fixed cost per point.

Points are partitioned into cells around pivots sampled from the points themselves, so dense areas
get many cells. Each point is compared with the members of its `n_probes` nearest cells. Cells are
in turn grouped into about sqrt(n_cells) regions, and a point is only compared with the pivots in
its `N_REGIONS_PROBED` nearest regions: by broadcast if the pivots fit, otherwise by a shuffle.

Regardless of skew, no task gets much more than `BLOCK_ITEMS` items and `BLOCK_QUERIES` queries.
A pair of points is only emitted as a row if it is a candidate for the result.
"""

import math
from collections.abc import Callable
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from newsloom.functions.blocks import RANK_SCALE, Block, top_k_matches, match_schema
from newsloom.functions.vectors import as_lists, as_matrix, as_rows
from newsloom.operators.joins import Lookup, broadcast_limit
from newsloom.operators.ranking import get_latest_per_key, get_top_k_per_key
from newsloom.session import materialise, materialise_with_metrics

CELL_ITEMS = 1_000
N_REGIONS_PROBED = 8
BLOCK_ITEMS = 8_000
BLOCK_QUERIES = 16_000
# Extra pivots sampled on top of one per `CELL_ITEMS` points, so that small inputs still get some.
_SPARE_PIVOTS = 32
_SIMILARITIES_PER_STEP = 2**20
_POINT = ("id", "vector", "group")
_OFFERED_CELLS = "lags array<double>, cells array<bigint>"


class CellIndex:
    """An index over a non-empty, stored set of unit-length points `(id, vector, group)`.

    Each cell is split into *parts*: one per oversized group, which queries from that group skip,
    and one for all other members. Each part is split evenly into as many blocks as it needs.
    Pivots have distinct groups, so more than `k` probes always return `k` matches if they exist.
    """

    def __init__(self, points: DataFrame, n_points: int, k: int, n_probes: int):
        self._k = k
        self._points = materialise(
            _with_cells(points, n_points, k, max(n_probes, k + 1))
        )
        members = self._points.select(*_POINT, F.col("cells")[0].alias("cell"))
        members = _prune_duplicate_vectors(members, k)
        members = materialise(members.withColumn("crowd", F.xxhash64("cell", "group")))
        hot_keys = members.groupBy("crowd").count().filter(F.col("count") > CELL_ITEMS)
        is_hot_key = F.col("count").isNotNull()
        partitioned = (
            Lookup.computed(hot_keys, "crowd", uses="count")
            .join(members, "left")
            .select(
                *_POINT,
                "cell",
                F.when(is_hot_key, F.col("crowd"))
                .otherwise(F.col("cell"))
                .alias("part"),
                F.when(is_hot_key, F.col("group")).alias("owner"),
            )
        )
        self._parts = Lookup.computed(
            partitioned.groupBy("cell", "owner", "part").count(), "cell"
        )
        block = F.xxhash64("part", F.pmod(F.xxhash64("id"), _n_blocks())).alias("block")
        with_sizes = replace(self._parts, key="part").join(
            partitioned.drop("cell", "owner")
        )
        self._blocks = with_sizes.select(*_POINT, block)

    def matches(self) -> DataFrame:
        """Return `(query_id, item_id, similarity)` for each point's top `k` per probed block.

        Matches below the point's `floor` are pruned, as it is known to have `k` better ones.
        """
        k = self._k

        def find_matches(queries: pa.Table, items: pa.Table) -> pa.Table:
            left = Block.of(queries)
            right = Block.of(items.sort_by("id"))
            return top_k_matches(left, right, queries["floor"].to_numpy(), k).table(
                left, right
            )

        block_no = F.explode(F.sequence(F.lit(0), _n_blocks() - 1))
        probes = self._probed_parts(self._with_floors()).withColumn(
            "block_no", block_no
        )
        probes = probes.select(
            *_POINT, "floor", F.xxhash64("part", "block_no").alias("block")
        )
        return _compare_by_block(
            probes, self._blocks, find_matches, match_schema(probes, probes)
        )

    def n_comparisons(self) -> int:
        """Count the comparisons across all probed cells, for tuning `n_probes`."""
        return self._probed_parts(self._points).agg(F.sum("count")).first()[0] or 0

    def _with_floors(self) -> DataFrame:
        """Add each point's `floor`: the score of its `k`-th match in its cell's first block."""
        k, columns = self._k, self._points.columns

        def compute_floors(queries: pa.Table, items: pa.Table) -> pa.Table:
            min_scores = np.full(len(queries), -np.inf)
            top_k = top_k_matches(Block.of(queries), Block.of(items), min_scores, k)
            return queries.select(columns).append_column(
                "floor", [top_k.floors(len(queries), k)]
            )

        first_block = F.xxhash64(F.col("cells")[0], F.lit(0).cast("bigint"))
        probes = self._points.withColumn("block", first_block)
        schema = StructType([*self._points.schema, *StructType.fromDDL("floor double")])
        return materialise(
            _compare_by_block(probes, self._blocks, compute_floors, schema)
        )

    def _probed_parts(self, points: DataFrame) -> DataFrame:
        probes = points.withColumn("cell", F.explode("cells")).drop("cells")
        return self._parts.join(probes).filter(
            ~F.col("owner").eqNullSafe(F.col("group"))
        )


def _prune_duplicate_vectors(items: DataFrame, k: int) -> DataFrame:
    """Drop items with duplicate vectors that cannot be in any query's top `k`.

    Keeps the `2k` lowest ids per vector, at most `k` per group: a query excludes one group, and so
    at most `k` of them. Results are unchanged, and duplicates cannot skew a cell.
    """
    # A 96-bit hash is enough to distinguish vectors, and sorts many times faster than they do.
    digest = {"high": F.xxhash64("vector"), "low": F.hash("vector")}
    per_group = get_top_k_per_key(
        items.withColumns(digest), [*digest, "group"], ["id"], k
    )
    return get_top_k_per_key(per_group, [*digest], ["id"], 2 * k).select(*items.columns)


def _with_cells(points: DataFrame, n_points: int, k: int, n_probes: int) -> DataFrame:
    """Add each point's nearest `cells`, its own first. A cell's id is its pivot's group."""
    n_samples = n_points // CELL_ITEMS + _SPARE_PIVOTS
    sample = points.filter(F.pmod(F.xxhash64("id"), F.lit(n_points)) < n_samples)
    distinct = get_latest_per_key(
        get_latest_per_key(sample, ["vector"], ["id"]), ["group"], ["id"]
    )
    totals = F.count("*"), F.sum(8 * F.size("vector") + 16)
    pivots, n_cells, n_bytes = materialise_with_metrics(
        distinct.select("vector", "group"), *totals
    )
    regions = pivots.orderBy("group").limit(math.isqrt(n_cells)).toArrow()["vector"]
    regions, n_regions = as_matrix(regions), max(N_REGIONS_PROBED, k + 1)
    if n_bytes <= broadcast_limit(points.sparkSession):
        return points.withColumn(
            "cells", _nearest_cells_broadcast(pivots, regions, n_regions, n_probes)
        )

    def nearest_regions(n: int) -> Column:
        @F.arrow_udf("array<bigint>")
        def find_nearest(vectors: pa.Array) -> pa.Array:
            return as_rows(_nearest_pivots(as_matrix(vectors), regions, n)[0])

        return find_nearest("vector")

    def find_nearest_cells(queries: pa.Table, items: pa.Table) -> pa.Table:
        if not len(items):
            return pa.table({})
        cells = items.sort_by("group")
        indices, scores = _nearest_pivots(
            as_matrix(queries["vector"]), as_matrix(cells["vector"]), n_probes
        )
        result = queries.select(_POINT).append_column("lags", as_rows(-scores))
        return result.append_column(
            "cells", as_rows(cells["group"].to_numpy()[indices])
        )

    probes = points.withColumn("block", nearest_regions(n_regions))
    probes = materialise(probes).withColumn("block", F.explode("block"))
    schema = StructType([*points.schema, *StructType.fromDDL(_OFFERED_CELLS)])
    candidates = _compare_by_block(
        probes,
        pivots.withColumn("block", nearest_regions(1)[0]),
        find_nearest_cells,
        schema,
    )
    sorted_cells = F.sort_array(
        F.flatten(F.collect_list(F.arrays_zip("lags", "cells")))
    )
    return candidates.groupBy("id").agg(
        F.first("vector").alias("vector"),
        F.first("group").alias("group"),
        F.slice(sorted_cells["cells"], 1, n_probes).alias("cells"),
    )


def _nearest_cells_broadcast(
    pivots: DataFrame, regions: np.ndarray, n_regions: int, n_probes: int
) -> Column:
    """Broadcast the pivots to find `vector`'s nearest cells in its `n_regions` nearest regions."""
    table = pivots.toArrow().sort_by("group")
    centres = as_matrix(table["vector"])
    cell_ids = table["group"].to_numpy()
    region_ids = _nearest_pivots(centres, regions, 1)[0][:, 0]
    by_region = {
        i: (centres[region_ids == i], cell_ids[region_ids == i])
        for i in np.unique(region_ids)
    }
    broadcast_pivots = pivots.sparkSession.sparkContext.broadcast(by_region)

    @F.arrow_udf("array<bigint>")
    def find_nearest(arrays: pa.Array) -> pa.Array:
        vectors = as_matrix(arrays)
        probed = _nearest_pivots(vectors, regions, n_regions)[0]
        neg_scores = np.full((*probed.shape, n_probes), np.inf)
        cells = np.zeros(neg_scores.shape, np.int64)
        for region, (region_centres, region_cell_ids) in broadcast_pivots.value.items():
            rows, cols = np.nonzero(probed == region)
            if len(rows):
                indices, scores = _nearest_pivots(
                    vectors[rows], region_centres, n_probes
                )
                neg_scores[rows, cols, : indices.shape[1]] = -scores
                cells[rows, cols, : indices.shape[1]] = region_cell_ids[indices]
        neg_scores = neg_scores.reshape(len(vectors), -1)
        cells = cells.reshape(len(vectors), -1)
        order = np.lexsort((cells, neg_scores))[:, :n_probes]
        is_valid = np.isfinite(np.take_along_axis(neg_scores, order, axis=1))
        return as_lists(
            is_valid.sum(axis=1), np.take_along_axis(cells, order, axis=1)[is_valid]
        )

    return find_nearest("vector")


def _nearest_pivots(
    vectors: np.ndarray, pivots: np.ndarray, n: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return indices and scores of each vector's `n` nearest pivots. Ties go to the lower index."""
    batch_size = max(1, _SIMILARITIES_PER_STEP // len(pivots))
    results = []
    for start in range(0, len(vectors), batch_size):
        scores = np.rint(vectors[start : start + batch_size] @ pivots.T * RANK_SCALE)
        indices = np.argsort(-scores, axis=1, kind="stable")[:, :n].copy()
        results.append((indices, np.take_along_axis(scores, indices, axis=1)))
    return tuple(map(np.concatenate, zip(*results)))


def _n_blocks() -> Column:
    return F.ceil(F.col("count") / BLOCK_ITEMS)


def _compare_by_block(
    queries: DataFrame,
    items: DataFrame,
    compare: Callable[[pa.Table, pa.Table], pa.Table],
    schema: StructType,
) -> DataFrame:
    """Cogroup queries and items by `block` and apply `compare`, salting skewed blocks."""
    n_salts = F.ceil(F.count("*") / BLOCK_QUERIES).alias("n_lanes")
    salt_counts = Lookup.computed(
        queries.groupBy("block").agg(n_salts), "block", uses="n_lanes"
    )
    query_salt = F.pmod(F.xxhash64("id"), F.col("n_lanes"))
    all_salts = F.explode(F.sequence(F.lit(0), F.col("n_lanes") - 1))
    salted_queries = salt_counts.join(queries).withColumn("lane", query_salt)
    salted_items = salt_counts.join(items).withColumn("lane", all_salts)
    # Re-alias the columns to avoid ambiguity, as queries and items derive from the same DataFrame.
    salted_items = salted_items.toDF(*salted_items.columns)
    grouped = salted_queries.groupBy("block", "lane").cogroup(
        salted_items.groupBy("block", "lane")
    )
    return grouped.applyInArrow(compare, schema)
