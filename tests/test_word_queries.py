"""Tests for word vector training and approximate nearest-neighbour queries against brute force."""

from collections import Counter

import numpy as np
import pytest
from pytest import approx

from newsloom.plans import words, words_sql
from tests.support import brute_force as slow
from tests.support.checks import (
    column,
    load_documents,
    align_rows_to_items,
    check_neighbour_recall,
    load_stop_words,
    compute_cooccurrence_lift,
)
from tests.support.frames import collect_rows, run_duckdb_sql, read_table_rows


def count_words(data_dir, category=None):
    documents = load_documents(data_dir, category)
    return Counter(word for row in documents for word in slow.words_of(row["article"]))


def get_embeddings_by_word(rows):
    return {row["word"]: row["embedding"] for row in rows}


def assert_every_word_has_a_vector(rows, word_counts, vector_size):
    assert len(rows) == len(word_counts)
    assert {row["word"]: row["n_occurrences"] for row in rows} == word_counts
    embeddings = column(rows, "embedding")
    assert embeddings.shape[1] == vector_size
    assert np.isfinite(embeddings).all() and embeddings.any(axis=1).all()


@pytest.fixture(scope="module")
def odd_vectors(spark, odd_dir):
    """Train word vectors on the edge-case archive.

    Training is deterministic, so the other queries use these same vectors.
    """
    return collect_rows(words.train_word_vectors(spark, odd_dir))


def test_train_word_vectors_covers_edge_case_vocabulary(odd_vectors, odd_dir):
    assert_every_word_has_a_vector(odd_vectors, count_words(odd_dir, "asia"), 3)


def test_train_word_vectors_gives_cooccurring_words_similar_embeddings(
    spark, large_dir
):
    rows = collect_rows(words.train_word_vectors(spark, large_dir))
    assert_every_word_has_a_vector(rows, count_words(large_dir, "asia"), 3)
    articles = [document["article"] for document in load_documents(large_dir, "asia")]
    assert (
        compute_cooccurrence_lift(
            get_embeddings_by_word(rows), articles, load_stop_words(large_dir)
        )
        >= 1.2
    )


def test_train_archive_word_vectors(spark, data_dir, sample_dir):
    rows = collect_rows(words.train_archive_word_vectors(spark, data_dir))
    frequent_word_counts = {
        word: n for word, n in count_words(data_dir).items() if n >= 5
    }
    assert_every_word_has_a_vector(rows, frequent_word_counts, 100)
    if data_dir == sample_dir:
        articles = [document["article"] for document in load_documents(data_dir)]
        assert (
            compute_cooccurrence_lift(
                get_embeddings_by_word(rows), articles, load_stop_words(data_dir)
            )
            >= 2
        )


def test_train_and_find_synonyms(spark, odd_dir, odd_vectors, capsys):
    vectors = get_embeddings_by_word(odd_vectors)
    unit_vectors = dict(zip(vectors, slow.normalise_rows(list(vectors.values()))))
    query_words = {
        row["word"] for row in read_table_rows(odd_dir, "word_queries")
    } & vectors.keys()
    rows = collect_rows(words.train_and_find_synonyms(spark, odd_dir))
    assert len(rows) == 5 * len(query_words) > 0
    for row in rows:
        query_vector = unit_vectors[row["query_word"]]
        candidates = sorted(vectors.keys() - {row["query_word"]})
        ranking = sorted(
            candidates, key=lambda word: -round(unit_vectors[word] @ query_vector, 9)
        )
        assert row["word"] == ranking[row["place"] - 1]
        assert row["similarity"] == approx(unit_vectors[row["word"]] @ query_vector)
        assert row["query_embedding"] == vectors[row["query_word"]]
        assert row["embedding"] == vectors[row["word"]]
    assert "only showing top 3 rows" in capsys.readouterr().out


def test_train_and_embed_phrases(spark, odd_dir, odd_vectors):
    vectors = get_embeddings_by_word(odd_vectors)
    phrases = read_table_rows(odd_dir, "token_phrases")
    rows = collect_rows(words.train_and_embed_phrases(spark, odd_dir))
    for phrase, row in zip(phrases, align_rows_to_items(phrases, rows, "phrase_id")):
        known_embeddings = [
            vectors[token] for token in phrase["tokens"] if token in vectors
        ]
        assert (row["n_tokens"], row["n_known"]) == (
            len(phrase["tokens"]),
            len(known_embeddings),
        )
        assert row["known_embeddings"] == known_embeddings
        embedding_sum = np.sum([[0, 0, 0], *known_embeddings], axis=0)
        assert row["embedding"] == approx(embedding_sum / max(row["n_tokens"], 1))


def test_vocabulary_neighbours(spark, data_dir):
    vectors = get_embeddings_by_word(read_table_rows(data_dir, "word_vectors"))
    nonzero_vectors = {word: vector for word, vector in vectors.items() if any(vector)}
    rows = list(map(tuple, words.vocabulary_neighbours(spark, data_dir).collect()))
    assert (
        check_neighbour_recall(rows, nonzero_vectors, dict(zip(vectors, vectors)), 5)
        >= 0.9
    )


def assert_related_articles_are_found(spark, data_dir):
    embedding_rows = run_duckdb_sql(data_dir, words_sql.ARTICLE_VECTORS)
    vectors = {
        row["doc_id"]: row["embedding"]
        for row in embedding_rows
        if any(row["embedding"])
    }
    group_keys = {
        row["doc_id"]: row["link"] or row["doc_id"] for row in load_documents(data_dir)
    }
    rows = list(map(tuple, words.related_articles(spark, data_dir).collect()))
    assert check_neighbour_recall(rows, vectors, group_keys, 5) >= 0.95


def test_related_articles(spark, data_dir):
    assert_related_articles_are_found(spark, data_dir)


def test_related_articles_on_large_dataset(spark, large_dir):
    assert_related_articles_are_found(spark, large_dir)
