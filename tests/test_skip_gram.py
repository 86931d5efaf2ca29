"""Test gradients, sharding and determinism of word-vector training. All texts are synthetic."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from pytest import approx

from newsloom.functions.skip_gram import Word2VecSettings, descend, compute_gradients
from newsloom.operators import word2vec
from newsloom.operators.word2vec import train_word_vectors
from newsloom.plans.archive import Archive
from newsloom.session import create_dataframe
from tests.support import brute_force as slow
from tests.support.checks import load_documents
from tests.support.frames import assert_same_rows, collect_rows

ARTICLE_SCHEMA = "doc_id int, article array<string>"


def log_likelihood(weights, sequences, negative_samples, settings):
    """Compute the skip-gram objective pair by pair. Word ID -1 is padding between documents."""
    total, window = 0.0, settings.window
    for sequence, negative_ids in zip(sequences, negative_samples):
        for i in range(window, len(sequence) - window):
            for j in range(i - window, i + window + 1):
                if i != j and min(sequence[i], sequence[j]) >= 0:
                    centre_vector = weights[2 * sequence[i]]
                    pair_weight = (window + 1 - abs(i - j)) / window
                    negative_loss = np.mean(
                        np.logaddexp(0, weights[2 * negative_ids + 1] @ centre_vector)
                    )
                    positive_loss = np.logaddexp(
                        0, -weights[2 * sequence[j] + 1] @ centre_vector
                    )
                    total -= pair_weight * (
                        positive_loss + settings.n_negatives * negative_loss
                    )
    return total


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    settings = Word2VecSettings(window=2)
    weights = rng.normal(size=(12, 3))
    batch = rng.integers(-1, 6, (3, 9)), rng.integers(0, 6, (3, 4)), settings
    indices, values = compute_gradients(weights, *batch)
    analytic_gradients = np.zeros_like(weights)
    analytic_gradients[indices] = values
    numerical_gradients = [
        (
            log_likelihood(weights + delta, *batch)
            - log_likelihood(weights - delta, *batch)
        )
        / 2e-6
        for delta in 1e-6 * np.eye(weights.size).reshape(-1, *weights.shape)
    ]
    assert analytic_gradients.ravel() == approx(numerical_gradients, abs=1e-5)


def test_context_windows_do_not_cross_document_boundaries():
    rng = np.random.default_rng(2)
    before = rng.normal(size=(5, 6)).astype(np.float32)
    after = before.copy()
    word_ids = np.array([0, 4, 1, 2, 3])
    doc_ids = np.array([0, 1, 2, 2, 3])
    descend(after, word_ids, doc_ids, Word2VecSettings(), rng)
    assert (after != before)[:, :3].any(axis=1).tolist() == [
        False,
        True,
        True,
        False,
        False,
    ]


def test_rejects_invalid_settings():
    with pytest.raises(ValueError, match="at least 1"):
        Word2VecSettings(window=0)


@pytest.fixture(scope="module")
def articles():
    """Texts on four topics; a third are copies of one, and a few have no or only rare words."""
    rng = np.random.default_rng(3)
    texts = [
        " ".join(f"{'abcd'[i % 4]}{n}" for n in rng.integers(0, 9, 60))
        for i in range(800)
    ]
    edge_cases = [None, [], [None], [" ."], ["Alone"], ["été\xa0七 " + "x" * 3_000]]
    return list(enumerate([*([text] for text in texts + texts[:1] * 400), *edge_cases]))


@pytest.fixture
def small_shards(monkeypatch):
    """Lower the shard size so each task gets several shards, as on a multi-million-word corpus."""
    monkeypatch.setattr(word2vec, "MAX_SHARD_WORDS", 7_000)


@pytest.mark.parametrize("min_count", [0, 2])
def test_sharded_training_learns_one_model_for_full_vocabulary(
    spark, articles, small_shards, min_count
):
    settings = Word2VecSettings(size=8, min_count=min_count)
    rows = collect_rows(
        train_word_vectors(create_dataframe(spark, articles, ARTICLE_SCHEMA), settings)
    )
    counts = Counter(word for _, article in articles for word in slow.words_of(article))
    expected = [(word, n) for word, n in counts.items() if n >= min_count]
    assert sorted((row["word"], row["n_occurrences"]) for row in rows) == sorted(
        expected
    )
    assert all(
        np.isfinite(row["embedding"]).all() and any(row["embedding"]) for row in rows
    )

    frequent_words = [row for row in rows if row["n_occurrences"] > 1]
    unit_vectors = slow.normalise_rows([row["embedding"] for row in frequent_words])
    for row, cosines in zip(frequent_words, unit_vectors @ unit_vectors.T):
        assert {frequent_words[i]["word"][0] for i in np.argsort(-cosines)[:9]} == {
            row["word"][0]
        }


def test_vectors_are_independent_of_partitioning_and_size_limits(
    spark, articles, small_shards, request
):
    df = create_dataframe(spark, articles, ARTICLE_SCHEMA)
    expected = collect_rows(train_word_vectors(df, Word2VecSettings()))
    request.getfixturevalue("little_fits")
    repartitioned_df = df.repartition(5).sortWithinPartitions("article")
    assert_same_rows(train_word_vectors(repartitioned_df, Word2VecSettings()), expected)


@pytest.mark.parametrize("archive", ["sample_dir", "large_dir"])
def test_training_makes_one_sharded_pass_per_epoch_for_any_corpus_size(
    spark, archive, request, monkeypatch
):
    def counting_train_epoch(texts, *args):
        n_words = F.sum(F.array_size(F.split("text", " ")))
        epoch_stats.append(tuple(texts.agg(F.count_distinct("shard"), n_words).first()))
        return train_epoch(texts, *args)

    epoch_stats = []
    train_epoch = word2vec.train_epoch
    data_dir = request.getfixturevalue(archive)
    monkeypatch.setattr(word2vec, "train_epoch", counting_train_epoch)
    asia_df = Archive(spark, data_dir).read("news_docs").filter("category = 'asia'")
    train_word_vectors(asia_df, Word2VecSettings(n_epochs=2))
    n_words = sum(
        len(slow.words_of(row["article"])) for row in load_documents(data_dir, "asia")
    )
    assert epoch_stats == [(word2vec.MIN_SHARDS, n_words)] * 2


def test_returns_no_vectors_when_all_words_are_below_min_count(spark, articles):
    df = create_dataframe(spark, articles[-6:], ARTICLE_SCHEMA)
    assert train_word_vectors(df, Word2VecSettings(min_count=2)).isEmpty()
