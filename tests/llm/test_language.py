"""Tests for language identification: network gradients and accuracy on held-out documents."""

import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from newsloom.llm.byte_cnn import ByteNetwork
from newsloom.llm.language import LanguageModel, LanguageSettings
from newsloom.llm.queries import document_languages
from newsloom.session import create_dataframe
from tests.llm.support import (
    EDGE_CASE_ROWS_WITH_LETTERS,
    assert_rows_preserved,
    make_corpus,
    values_by_id,
)
from tests.support.checks import align_rows_to_items
from tests.support.frames import collect_rows, read_table_rows

FAST_SETTINGS = LanguageSettings(n_steps=80, max_windows=300)
# Three synthetic languages, two of which use the same letters in a different order.
SYLLABLES = {
    "ka": ["ka", "ri", "mo"],
    "ak": ["aki", "orm", "ir"],
    "ж": ["жу", "да", "ли"],
}


def make_language_text(lang, n_words, seed=0):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=3)) for _ in range(n_words))


@pytest.fixture(scope="module")
def labelled(spark):
    doc_counts = {"ka": 600, "ak": 30, "ж": 5}
    rows = [
        (lang, make_language_text(lang, 30, seed))
        for lang, n in doc_counts.items()
        for seed in range(1, n + 1)
    ]
    return create_dataframe(spark, rows, "lang string, text string")


@pytest.fixture(scope="module")
def model(labelled):
    return LanguageModel.fit(labelled, FAST_SETTINGS)


def test_gradients_match_finite_differences():
    network = ByteNetwork.untrained((1, 3), 2, 3, n_classes=3, seed=0)
    network.weights.update(
        {name: value.astype(float) for name, value in network.weights.items()}
    )
    rng = np.random.default_rng(0)
    windows = rng.integers(257, size=(9, 12))
    labels = np.arange(9) % 3

    def compute_loss(name, delta):
        weights = network.weights | {name: network.weights[name] + delta}
        perturbed = ByteNetwork(weights, network.reach)
        return -np.log(perturbed.probabilities(windows)[np.arange(9), labels]).mean()

    for name, gradient in network.gradients(windows, labels).items():
        delta = rng.normal(0, 1e-6, gradient.shape) * (
            network.reach if name == "kernels" else 1
        )
        central_diff = (compute_loss(name, delta) - compute_loss(name, -delta)) / 2
        assert central_diff == pytest.approx((gradient * delta).sum())


def test_identifies_rare_languages_and_classifies_on_full_text(spark, model):
    mixed_text = f"{make_language_text('ka', 3_000)} {make_language_text('ak', 9_000)}"
    texts = [*(make_language_text(lang, 6) for lang in SYLLABLES), mixed_text]
    result = model.identify(make_corpus(spark, texts))
    assert values_by_id(result, "lang_pred") == [*SYLLABLES, "ak"]
    assert values_by_id(result, "score") == pytest.approx([1, 1, 1, 0.8], abs=0.08)
    filtered = model.keep_identified(
        make_corpus(spark, texts), min_score=0.9, languages=["ak", "ж"]
    )
    assert values_by_id(filtered, "doc_id") == [1, 2]


def test_model_is_independent_of_input_partitioning(labelled, model):
    refit_weights = LanguageModel.fit(
        labelled.repartition(5), FAST_SETTINGS
    ).network.weights
    assert all(
        (refit_weights[name] == value).all()
        for name, value in model.network.weights.items()
    )


def test_handles_edge_cases(odd_docs, no_docs):
    model = LanguageModel.fit(odd_docs, FAST_SETTINGS)
    result = model.identify(odd_docs.withColumn("score", F.lit("replaced")))
    assert_rows_preserved(result)
    for row in collect_rows(result):
        if any(map(str.isalpha, row["text"] or "")):
            assert row["lang_pred"] in ("en", "fr") and 0.5 <= row["score"] <= 1
        else:
            assert (row["lang_pred"], row["score"]) == ("und", 0)
    assert_rows_preserved(model.keep_identified(odd_docs), EDGE_CASE_ROWS_WITH_LETTERS)
    assert model.identify(no_docs).isEmpty()

    empty_model = LanguageModel.fit(no_docs)
    assert {
        row["lang_pred"] for row in collect_rows(empty_model.identify(odd_docs))
    } == {"und"}
    assert_rows_preserved(
        empty_model.keep_identified(odd_docs), EDGE_CASE_ROWS_WITH_LETTERS
    )


def test_document_languages(spark, sample_dir):
    documents = read_table_rows(sample_dir, "documents")
    rows = align_rows_to_items(
        documents, collect_rows(document_languages(spark, sample_dir))
    )
    assert all(
        row["held_out"] == (zlib.crc32(b"%d" % row["doc_id"]) % 4 == 2) for row in rows
    )
    held_out = [
        (doc["lang"], row) for doc, row in zip(documents, rows) if row["held_out"]
    ]
    assert np.mean([row["lang_pred"] == lang for lang, row in held_out]) >= 0.98
