"""Tests for near-duplicate detection, checked against a brute-force all-pairs comparison."""

import random
from fractions import Fraction
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pytest

from newsloom.llm import near_duplicates
from newsloom.llm.components import connected_components
from newsloom.llm.near_duplicates import NearDuplicates
from newsloom.llm.queries import near_duplicate_groups
from newsloom.llm.queries_sql import NEAR_DUPLICATE_GROUPS
from newsloom.llm.shingles import Similarity
from newsloom.session import create_dataframe
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    assert_rows_preserved,
    make_corpus,
    run_corpus_sql,
    make_random_text,
    values_by_id,
)
from tests.support.frames import assert_same_rows, collect_rows

TRIGRAM_SIMILARITY = Similarity(n_words=3, threshold=0.85)


def reference_connected_components(n_nodes, edges):
    roots = list(range(n_nodes))
    for src, dst in edges:
        low, high = sorted([roots[src], roots[dst]])
        roots = (
            [low if root == high else root for root in roots] if low != high else roots
        )
    return roots


def brute_force_duplicate_groups(texts, similarity):
    n = similarity.n_words
    threshold = Fraction(str(similarity.threshold))
    word_lists = map(str.split, texts)
    shingle_sets = [
        {tuple(words[i : i + n]) for i in range(max(len(words) - n + 1, 1))}
        for words in word_lists
    ]
    pairs = combinations(enumerate(shingle_sets), 2)
    edges = [(i, j) for (i, a), (j, b) in pairs if len(a & b) >= threshold * len(a | b)]
    return reference_connected_components(len(texts), edges)


def apply_random_edits(text, n_edits, rng):
    words = text.split()
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"e{rng.randrange(10**6)}"
    return " ".join(words)


@pytest.fixture(scope="module")
def hard_texts():
    """A large near-threshold cluster, a long chain, exact duplicates and texts sharing a passage."""
    rng = random.Random(5)
    base = make_random_text(110, 1)
    passage = make_random_text(70, 2)
    variants = [apply_random_edits(base, rng.randrange(1, 5), rng) for _ in range(130)]
    chain = [
        " ".join(make_random_text(400, 3).split()[start : start + 80])
        for start in range(0, 300, 5)
    ]
    overlapping = [
        f"{passage} {make_random_text(rng.randrange(4, 30), 100 + i)}"
        for i in range(90)
    ]
    texts = [
        *variants,
        *chain,
        *overlapping,
        *[make_random_text(40, 4)] * 30,
        *(make_random_text(50, i) for i in range(9, 40)),
    ]
    rng.shuffle(texts)
    return texts


def test_min_and_max_hashes_both_estimate_jaccard_similarity():
    similarity = Similarity(n_words=1, threshold=0.5, band_width=8)
    texts = [
        " ".join(map(str, numbers)) for numbers in (range(1_500), range(500, 2_000))
    ]
    signature_a, signature_b = map(
        similarity.extremes, similarity.hash_sets(pa.array(texts))
    )
    matches = (signature_a == signature_b).reshape(2, -1)
    assert len(signature_a) == similarity.n_bands * similarity.band_width
    assert matches.mean(axis=1) == pytest.approx([0.5, 0.5], abs=0.03)
    assert abs(np.corrcoef(matches)[0, 1]) < 0.06


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(0)
    nodes = rng.sample(range(400), 400)
    edges = [*pairwise(nodes[:100]), *((nodes[100], leaf) for leaf in nodes[100:250])]
    edges += [rng.sample(nodes[250:], 2) for _ in range(90)]
    roots = dict(
        connected_components(create_dataframe(spark, edges, "a long, b long")).collect()
    )
    assert [
        roots.get(node, node) for node in range(400)
    ] == reference_connected_components(400, edges)


@pytest.mark.parametrize("similarity", [TRIGRAM_SIMILARITY, Similarity()])
def test_groups_match_brute_force(spark, hard_texts, similarity):
    deduplicator = NearDuplicates(make_corpus(spark, hard_texts), similarity)
    expected = brute_force_duplicate_groups(hard_texts, similarity)
    assert values_by_id(deduplicator.components(), "component_id") == expected
    assert values_by_id(deduplicator.survivors(), "doc_id") == sorted(set(expected))


def test_groups_match_brute_force_with_skewed_buckets_and_small_quota(
    spark, hard_texts, little_fits, monkeypatch
):
    monkeypatch.setattr(near_duplicates, "FIRST_QUOTA", 1)
    components = NearDuplicates(
        make_corpus(spark, hard_texts), TRIGRAM_SIMILARITY, block_size=8
    ).components()
    assert values_by_id(components, "component_id") == brute_force_duplicate_groups(
        hard_texts, TRIGRAM_SIMILARITY
    )


def test_applies_exact_threshold_to_full_text(spark):
    words = [f"w{i}" for i in range(202)]
    at_threshold = " ".join(words), " ".join(words[:172])
    below_threshold = " ".join(words[::-1]), " ".join(words[::-1][:171])
    short_texts = "Two  WORDS", "two\twords\n", "two", "Été", "été"
    long_texts = LONG_TEXT, f"{LONG_TEXT} more", LONG_TEXT[: len(LONG_TEXT) * 4 // 5]
    docs = make_corpus(
        spark, [*at_threshold, *below_threshold, *short_texts, *long_texts]
    )
    components = NearDuplicates(docs, TRIGRAM_SIMILARITY).components()
    assert values_by_id(components, "component_id") == [
        0,
        0,
        2,
        3,
        4,
        4,
        6,
        7,
        8,
        9,
        9,
        11,
    ]
    assert values_by_id(components, "n_shingles")[:7] == [200, 170, 200, 169, 1, 1, 1]


def test_handles_edge_cases(spark, odd_docs, no_docs):
    deduplicator = NearDuplicates(odd_docs)
    rows = collect_rows(deduplicator.components())
    assert len(rows) == len(EDGE_CASE_ROWS)
    assert all(row["kept"] and row["component_id"] == row["doc_id"] for row in rows)
    assert {row["n_shingles"] for row in rows if row["doc_id"] in (1, 2, 3)} == {0}
    assert_rows_preserved(deduplicator.survivors(), set(EDGE_CASE_ROWS))
    docs_with_null_id = create_dataframe(
        spark, [(None, "a b"), (9, "A b")], "doc_id long, text string"
    )
    assert NearDuplicates(docs_with_null_id).survivors().collect() == [(9, "A b")]
    assert NearDuplicates(no_docs).survivors().isEmpty()


def test_near_duplicate_groups(spark, sample_dir):
    expected = run_corpus_sql(sample_dir, NEAR_DUPLICATE_GROUPS)
    assert_same_rows(near_duplicate_groups(spark, sample_dir), expected)
