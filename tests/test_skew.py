"""Test joins, ranking and neighbour search under skew: a third of rows share one key or vector."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from newsloom.operators import cell_index, neighbours
from newsloom.operators.joins import (
    Lookup,
    broadcast_limit,
    collect_bounded,
    repeat_rows,
    sieve,
)
from newsloom.operators.ranking import (
    get_latest_per_key,
    add_global_row_number,
    get_top_k_per_key,
)
from newsloom.session import create_dataframe
from tests.support import brute_force as slow
from tests.support.checks import check_neighbour_recall
from tests.support.frames import (
    assert_same_rows,
    get_executed_plan,
    collect_rows,
    get_node_row_counts,
    shuffled_columns,
)

POINT_SCHEMA = "id int, group string, embedding array<double>"


@pytest.fixture(scope="module")
def skewed(spark):
    """Return skewed rows: a third have key `hot`, a sixth a null key, a sixth an unmatched key."""
    bucket = F.col("id") % 6
    key = F.when(bucket < 2, "hot").when(bucket == 2, None).when(bucket == 3, "absent")
    return spark.range(600).select(
        "id", key.otherwise(F.col("id").cast("string")).alias("key")
    )


@pytest.fixture(scope="module")
def table(spark):
    entries = [("hot", 1), ("hot", 2), (None, 3), *((str(i), i) for i in range(300))]
    return create_dataframe(spark, entries, "key string, value int")


@pytest.mark.parametrize("join", [Lookup.join, Lookup.join_few])
@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_large_lookup_join_matches_plain_join(skewed, table, little_fits, how, join):
    lookup = Lookup.stored(table, "key")
    assert not lookup.is_small
    assert_same_rows(join(lookup, skewed, how), skewed.join(table, "key", how))


def test_most_unmatched_rows_bypass_shuffle(spark, little_fits, monkeypatch):
    join_input_counts, original_join = [], Lookup.join

    def counting_join(lookup, df, how):
        join_input_counts.append(df.count())
        return original_join(lookup, df, how)

    monkeypatch.setattr(Lookup, "join", counting_join)
    lookup = Lookup.stored(spark.range(0, 3_000, 30), "id")
    assert lookup.join_few(spark.range(3_000), "anti").count() == 2_900
    assert 100 <= sum(join_input_counts) < 300


@pytest.mark.parametrize("how", ["inner", "left"])
def test_lookup_derives_hot_keys_from_count_column(
    skewed, little_fits, monkeypatch, how
):
    monkeypatch.delattr(Lookup, "hot_keys")
    counts_df = skewed.groupBy("key").count()
    lookup = Lookup.computed(counts_df, "key", uses="count")
    assert not lookup.is_small
    assert_same_rows(lookup.join(skewed, how), skewed.join(counts_df, "key", how))


def test_large_lookup_broadcasts_only_hot_keys(spark, skewed, table, little_fits):
    hot_keys = {
        row.hot_key for row in Lookup.stored(table, "key").hot_keys(skewed).collect()
    }
    assert hot_keys == {"hot", "absent", None}
    assert (
        Lookup.stored(table.filter("key = 'hot'"), "key").n_bytes
        <= broadcast_limit(spark) / 3
    )


def test_oversized_hot_key_is_not_broadcast(spark, skewed, little_fits):
    oversized_df = create_dataframe(
        spark, [("hot", "x" * 1_000)], "key string, value string"
    )
    assert (
        Lookup.stored(oversized_df, "key")
        .hot_keys(skewed)
        .filter("hot_key = 'hot'")
        .isEmpty()
    )


def test_small_lookup_is_broadcast_without_shuffle(skewed, table):
    plan = get_executed_plan(Lookup.stored(table, "key").join(skewed))
    assert "BroadcastHashJoin" in plan and "Exchange hashpartitioning" not in plan


def test_over_capacity_prefilter_has_no_false_negatives(spark, little_fits):
    df = spark.range(3_000)
    keys_df = spark.range(0, 3_000, 10)
    candidate_ids = {row.id for row in sieve(df, keys_df, "id", 300).collect()}
    assert candidate_ids > set(range(0, 3_000, 10)) and len(candidate_ids) < 1_000


def test_collect_bounded_raises_instead_of_truncating(skewed):
    assert len(collect_bounded(skewed, 600, "rows")) == 600
    with pytest.raises(ValueError, match="at most 599 rows"):
        collect_bounded(skewed, 599, "rows")


def test_repeat_rows_spreads_hot_key_across_partitions(spark):
    df = create_dataframe(spark, [("hot", 1_001), ("once", 1)], "key string, n bigint")
    repeated_df = repeat_rows(df, "key", "n", chunk=50).withColumn(
        "task", F.spark_partition_id()
    )
    actual = repeated_df.collect()
    assert sorted(row[:2] for row in actual) == [
        *(("hot", i) for i in range(1_001)),
        ("once", 0),
    ]
    assert len({row.task for row in actual if row.key == "hot"}) == 4


def test_repeat_rows_skips_repartition_without_hot_keys(spark):
    df = create_dataframe(spark, [("a", 3), ("b", 1)], "key string, n bigint")
    repeated_df = repeat_rows(df, "key", "n").withColumn("task", F.spark_partition_id())
    assert repeated_df.collect() == [("a", 0, 0), ("a", 1, 0), ("a", 2, 0), ("b", 0, 0)]


def test_latest_and_top_k_reduce_before_shuffle(skewed):
    latest_df = get_latest_per_key(skewed, ["key"], ["id"], F.count("*").alias("n"))
    assert tuple(latest_df.filter("key = 'hot'").first()) == ("hot", 200, 595)
    assert "partial_max_by" in get_executed_plan(latest_df)
    top_k_df = get_top_k_per_key(skewed, ["key"], [F.desc("id")], 2)
    assert [
        row.id for row in top_k_df.filter("key IS NULL").orderBy("place").collect()
    ] == [596, 590]
    assert "row_number(), 2, Partial" in get_executed_plan(top_k_df)


def test_global_row_numbers_are_contiguous_across_range_partitions(skewed):
    numbered = (
        add_global_row_number(skewed, [F.desc_nulls_last("key"), "id"], "no")
        .orderBy("no")
        .collect()
    )
    assert [row.no for row in numbered] == list(range(600))
    assert [row.id for row in numbered] == [
        row.id for row in skewed.orderBy(F.desc_nulls_last("key"), "id").collect()
    ]


@pytest.fixture
def tiny_cells(monkeypatch):
    """Lower index limits to simulate a huge dataset: many regions, full cells, blocks and lanes."""
    for name, size in {"CELL_ITEMS": 2, "BLOCK_ITEMS": 15, "BLOCK_QUERIES": 40}.items():
        monkeypatch.setattr(cell_index, name, size)


@pytest.fixture(scope="module")
def points():
    """Return random points, duplicates across many groups, and near-duplicates within one group."""
    rng = np.random.default_rng(3)
    random_points = [
        (f"own {i}", vector) for i, vector in enumerate(rng.normal(size=(150, 4)))
    ]
    duplicates = [(f"copy {i % 40}", np.array([1.0, 2, 3, 4])) for i in range(150)]
    revisions = [("revised", 1 + vector / 50) for vector in rng.normal(size=(150, 4))]
    rows = [*random_points, *duplicates, *revisions, ("zero", np.zeros(4))]
    ids = rng.permutation(len(rows)).tolist()
    return sorted((i, group, vector.tolist()) for i, (group, vector) in zip(ids, rows))


def brute_force_neighbours(points):
    """Yield each non-zero point's ID with `(id, cosine)` pairs from other groups, nearest first."""
    ids, groups, vectors = zip(*(point for point in points if any(point[2])))
    unit_vectors = slow.normalise_rows(vectors)
    for query_id, query_group, cosines in zip(
        ids, groups, (unit_vectors @ unit_vectors.T).tolist()
    ):
        candidates = [
            (i, cosine)
            for i, group, cosine in zip(ids, groups, cosines)
            if group != query_group
        ]
        yield query_id, sorted(candidates, key=lambda pair: -round(pair[1], 9))


def brute_force_top_three(points):
    return [
        dict(query_id=query_id, place=rank, item_id=item_id, similarity=cosine)
        for query_id, candidates in brute_force_neighbours(points)
        for rank, (item_id, cosine) in enumerate(candidates[:3], 1)
    ]


def test_exact_top_k_and_threshold_searches_match_brute_force(
    spark, points, any_limits, monkeypatch
):
    monkeypatch.setattr(neighbours, "TILE_POINTS", 100)
    df = create_dataframe(spark, points, POINT_SCHEMA).repartition(3)
    assert_same_rows(
        neighbours.find_approx_neighbours(df, 3, n_probes=None),
        brute_force_top_three(points),
    )
    expected = [
        dict(query_id=query_id, item_id=item_id, similarity=cosine)
        for query_id, candidates in brute_force_neighbours(points)
        for item_id, cosine in candidates
        if round(cosine, 9) >= 0.95
    ]
    assert_same_rows(neighbours.ExactSearch(df).similar(df, 0.95), expected)


def test_cell_index_has_high_recall_regardless_of_size_limits(
    spark, points, tiny_cells, request
):
    df = create_dataframe(spark, points, POINT_SCHEMA)
    baseline = collect_rows(neighbours.find_approx_neighbours(df, 3))
    vectors = {i: vector for i, _, vector in points if any(vector)}
    groups = {i: group for i, group, _ in points}
    rows = [tuple(row.values()) for row in baseline]
    assert check_neighbour_recall(rows, vectors, groups, 3) >= 0.95

    request.getfixturevalue("little_fits")
    for name in ("BLOCK_ITEMS", "BLOCK_QUERIES"):
        request.getfixturevalue("monkeypatch").setattr(cell_index, name, 1_000)
    assert_same_rows(neighbours.find_approx_neighbours(df.repartition(3), 3), baseline)


def test_cell_index_handles_fewer_than_k_candidates(spark, tiny_cells):
    rows = [(i, "many" if i else "alone", [1.0, i / 10]) for i in range(60)]
    assert_same_rows(
        neighbours.find_approx_neighbours(
            create_dataframe(spark, rows, POINT_SCHEMA), 3
        ),
        brute_force_top_three(rows),
    )


def test_cell_index_prunes_candidate_cells_and_matches_before_shuffle(spark, plans):
    vectors = np.random.default_rng(5).normal(size=(800, 3)).tolist()
    random_points = [(i, str(i), vector) for i, vector in enumerate(vectors)]
    actual_df = neighbours.find_approx_neighbours(
        create_dataframe(spark, random_points, POINT_SCHEMA).repartition(2), 3
    )
    assert_same_rows(actual_df, brute_force_top_three(random_points))
    n_matches = sum(
        get_node_row_counts(
            plans[-1], "FlatMapCoGroupsInArrow", "pythonNumRowsReceived"
        )
    )
    assert 3 * 800 <= n_matches <= 6 * 800
    assert "lags" not in set().union(*map(shuffled_columns, plans))
