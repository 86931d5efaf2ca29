"""Tests that TF-IDF weights and keywords are exact on edge cases and shuffle few rows."""

import random
from collections import Counter, defaultdict
from math import hypot, log

import pytest
from pyspark.sql import functions as F

from newsloom.operators.joins import BROADCAST_LIMIT_SETTING
from newsloom.operators.tfidf import TermIndex
from newsloom.session import create_dataframe
from tests.support import brute_force as slow
from tests.support.frames import (
    assert_same_rows,
    select_columns,
    collect_rows,
    get_node_row_counts,
    session_settings,
)

DOCUMENT_SCHEMA = "doc_id int, section string, article array<string>"
ARROW_BATCH_SIZE_KEY = "spark.sql.execution.arrow.maxRecordsPerBatch"
WEIGHT_COLUMNS = ("doc_id", "section", "term", "tf", "tfidf", "weight")
# All articles in this file are synthetic test data.
EDGE_CASE_DOCUMENTS = [
    (1, "a", ["rain rain delta"]),
    (2, "a", ["rain ", None, "Délta lone lone"]),
    (3, "b", ["only rare words"]),
    (4, "b", None),
    (5, "c", [" . "]),
    (6, None, ["rain " + " ".join(f"r{i}" for i in range(20))]),
    (None, "a", ["rain delta nameless r1"]),
    *((i, "d", ["rain wind wind"]) for i in range(10, 30)),
]


def make_term_index(spark, documents, n_tasks=1):
    documents_df = create_dataframe(spark, documents, DOCUMENT_SCHEMA)
    return TermIndex(documents_df.repartitionByRange(n_tasks, "doc_id"), [])


def reference_weights(documents):
    term_counts = [Counter(slow.words_of(article)) for _, _, article in documents]
    doc_freq, rows = Counter(term for counts in term_counts for term in counts), []
    for (doc_id, section, _), counts in zip(documents, term_counts):
        tfidf = {
            term: tf * log((len(term_counts) + 1) / (doc_freq[term] + 1))
            for term, tf in counts.items()
        }
        norm = hypot(*tfidf.values()) or 1
        rows += [
            (doc_id, section, term, counts[term], x, x / norm)
            for term, x in tfidf.items()
        ]
    return [dict(zip(WEIGHT_COLUMNS, row)) for row in rows]


def reference_keywords(documents, k):
    section_sizes = Counter(section for _, section, _ in documents)
    weights = defaultdict(list)
    rows = []
    for row in reference_weights(documents):
        weights[row["section"], row["term"]].append(row["weight"])
    for section in section_sizes.keys() - {None}:
        scores = [
            dict(
                section=section,
                term=term,
                score=sum(term_weights) / section_sizes[section],
                n_docs=len(term_weights),
            )
            for (term_section, term), term_weights in weights.items()
            if term_section == section
        ]
        scores.sort(key=lambda row: (-round(row["score"], 9), row["term"]))
        rows += [{**row, "place": rank} for rank, row in enumerate(scores[:k], 1)]
    return rows


def generate_random_documents(n_documents, n_sections):
    """Generate documents with Zipf-distributed sections and words; top words vary by section."""
    rng = random.Random(0)

    def sample_ranks(n_ranks, n_samples):
        return rng.choices(
            range(n_ranks), [1 / (1 + i) for i in range(n_ranks)], k=n_samples
        )

    return [
        (
            i,
            f"s{section}",
            [
                " ".join(
                    f"w{(rank + 37 * section) % 500}" for rank in sample_ranks(500, 30)
                )
            ],
        )
        for i, section in enumerate(sample_ranks(n_sections, n_documents))
    ]


def test_weights_match_reference_on_edge_cases(spark, any_limits):
    weights_df = make_term_index(spark, EDGE_CASE_DOCUMENTS, n_tasks=9).weights()
    assert set(weights_df.columns) == {*WEIGHT_COLUMNS, "idf", "length"}
    assert_same_rows(
        weights_df.select(*WEIGHT_COLUMNS), reference_weights(EDGE_CASE_DOCUMENTS)
    )


def test_weights_keep_all_rows_for_duplicate_doc_ids(spark, any_limits):
    documents = [*EDGE_CASE_DOCUMENTS, EDGE_CASE_DOCUMENTS[0]]
    expected = reference_weights(documents)
    if any_limits == "little_fits":
        # This path regroups by doc_id, so documents with the same ID share one L2 norm.
        for row in expected:
            row["weight"] /= 2**0.5 if row["doc_id"] == 1 else 1
    assert_same_rows(
        make_term_index(spark, documents).weights().select(*WEIGHT_COLUMNS), expected
    )


def test_common_terms_are_shuffled_as_one_row_per_document(spark, little_fits, plans):
    documents = [(i, "a", [f"rain wind wind sun snow r{i // 2}"]) for i in range(100)]
    actual = collect_rows(make_term_index(spark, documents).weights())
    assert_same_rows(
        select_columns(actual, *WEIGHT_COLUMNS), reference_weights(documents)
    )
    assert max(
        get_node_row_counts(plans[-1], "Exchange", "shuffleRecordsWritten")
    ) == 2 * len(documents)


def test_single_document_terms_do_not_trigger_shuffle(spark, little_fits, plans):
    documents = [(i, "a", [f"rain w{i % 3} lone{i} lone{i}"]) for i in range(100)]
    actual = collect_rows(make_term_index(spark, documents).weights())
    assert_same_rows(
        select_columns(actual, *WEIGHT_COLUMNS), reference_weights(documents)
    )
    assert "Exchange" not in plans[-1].toString()


@pytest.mark.parametrize("limit", ["1", "700"])
def test_edge_cases_when_shared_terms_exceed_broadcast_limit(spark, limit):
    documents = [
        *EDGE_CASE_DOCUMENTS,
        *((100 + i, "e", [f"rain wind p{i // 2}"]) for i in range(40)),
    ]
    with session_settings(
        spark, {BROADCAST_LIMIT_SETTING: limit, ARROW_BATCH_SIZE_KEY: "1"}
    ):
        index = make_term_index(spark, documents, n_tasks=2)
        assert_same_rows(
            index.weights().select(*WEIGHT_COLUMNS), reference_weights(documents)
        )
        assert_same_rows(
            index.group_keywords("section", 1), reference_keywords(documents, 1)
        )


def test_search_ignores_out_of_vocabulary_terms(spark):
    phrases = [(1, "lone"), (2, "lone unheard")]
    searches_df = create_dataframe(spark, phrases, "search_id int, phrase string")
    first, second = collect_rows(
        make_term_index(spark, EDGE_CASE_DOCUMENTS).search(searches_df, 1)
    )
    assert (
        first["doc_id"] == second["doc_id"] == 2 and first["score"] == second["score"]
    )


def test_group_keywords_prunes_low_scoring_terms_before_shuffle(spark, plans):
    documents = generate_random_documents(800, n_sections=3)
    index = make_term_index(spark, documents, n_tasks=2)
    plans.clear()
    assert_same_rows(
        index.group_keywords("section", 2), reference_keywords(documents, 2)
    )
    n_shuffled = sum(
        sum(get_node_row_counts(plan, "Exchange", "shuffleRecordsWritten"))
        for plan in plans
    )
    assert (
        n_shuffled
        < len({(row["section"], row["term"]) for row in reference_weights(documents)})
        / 4
    )


@pytest.mark.parametrize("batch_size", ["7", "10000"])
def test_group_keywords_with_skewed_group_sizes(spark, any_limits, batch_size):
    documents = generate_random_documents(300, n_sections=40)
    with session_settings(spark, {ARROW_BATCH_SIZE_KEY: batch_size}):
        keywords_df = make_term_index(spark, documents, n_tasks=2).group_keywords(
            "section", 2
        )
        assert_same_rows(keywords_df, reference_keywords(documents, 2))


def test_group_keywords_finds_top_term_not_ranked_first_in_any_batch(spark):
    words_per_batch = [
        " ".join(f"b{batch}w{j}" for j in range(12)) for batch in range(20)
    ]
    documents = [
        (i, "a", [f"steady {words}"]) for i, words in enumerate(words_per_batch)
    ]
    documents += [(100 + i, "b", ["other"]) for i in range(20)]
    with session_settings(spark, {ARROW_BATCH_SIZE_KEY: "1"}):
        actual = collect_rows(
            make_term_index(spark, documents).group_keywords("section", 1)
        )
    assert {row["term"] for row in actual} == {"steady", "other"}


def test_group_keywords_when_tied_terms_exceed_candidate_limit(spark):
    documents = [(i, "a", [f"w{99 - i}"]) for i in range(40)]
    documents.append((40, "b", [" ".join(f"v{i}" for i in range(40))]))
    with session_settings(spark, {ARROW_BATCH_SIZE_KEY: "5"}):
        actual = collect_rows(
            make_term_index(spark, documents).group_keywords("section", 1)
        )
    assert {row["term"] for row in actual} == {"w60", "v0"}


def test_group_keywords_with_edge_case_and_duplicate_documents(spark):
    documents = [*EDGE_CASE_DOCUMENTS, EDGE_CASE_DOCUMENTS[0]]
    with session_settings(spark, {ARROW_BATCH_SIZE_KEY: "1"}):
        keywords_df = make_term_index(spark, documents).group_keywords("section", 3)
        assert_same_rows(keywords_df, reference_keywords(documents, 3))


def test_group_keywords_with_duplicate_doc_ids(spark, any_limits):
    documents = [(1, "a", ["rain"])] * 9 + [(i, "a", ["wind"]) for i in range(2, 7)]
    documents += [(i, None, [f"r{i}"]) for i in range(7, 20)]
    (top_keyword,) = collect_rows(
        make_term_index(spark, documents).group_keywords("section", 1)
    )
    # When the nine duplicates share one L2 norm, each has a weight of 1/3.
    term, n_docs = ("wind", 5) if any_limits == "little_fits" else ("rain", 9)
    assert (top_keyword["term"], top_keyword["score"]) == (
        term,
        pytest.approx(n_docs / 14),
    )


def test_group_keywords_includes_zero_weight_terms(spark):
    documents = [(1, "a", ["rain wind"]), (2, "b", ["rain wind sun"])]
    keywords_df = make_term_index(spark, documents).group_keywords("section", 2)
    assert_same_rows(keywords_df, reference_keywords(documents, 2))


def test_group_keywords_supports_array_group_keys(spark):
    documents = generate_random_documents(20, n_sections=2)
    documents_df = create_dataframe(spark, documents, DOCUMENT_SCHEMA).withColumn(
        "section", F.array("section")
    )
    keywords_df = TermIndex(documents_df, []).group_keywords("section", 2)
    assert_same_rows(
        keywords_df.withColumn("section", F.col("section")[0]),
        reference_keywords(documents, 2),
    )
