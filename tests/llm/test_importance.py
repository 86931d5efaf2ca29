"""Tests for importance weights, checked against exact n-gram counts, and weighted resampling."""

import math
import re
from collections import Counter
from itertools import pairwise
from statistics import fmean

import pytest
from pyspark.sql import functions as F

from newsloom.llm.documents import read_documents, read_labels
from newsloom.llm.importance import (
    NGRAMS_PER_PASSAGE,
    ImportanceModel,
    select_target_corpus,
    resample,
)
from newsloom.llm.queries import quality_sample
from newsloom.session import create_dataframe
from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_rows_preserved,
    make_corpus,
    values_by_id,
)
from tests.support.frames import assert_same_rows, collect_rows


def grams_of(text):
    tokens = re.findall(r"\w+|[^\w\s]+", (text or "").lower())
    return [*tokens, *pairwise(tokens)]


def test_weights_match_target_to_raw_log_likelihood_ratio(spark):
    target = ["The river rose.", "The river fell, slowly."]
    raw = [*target, "BUY now!!! buy now!!!", "the rose", "", None]
    raw_counts, target_counts = (
        Counter(sum(map(grams_of, texts), [])) for texts in (raw, target)
    )
    raw_probs = {
        ngram: count / raw_counts.total() for ngram, count in raw_counts.items()
    }
    smoothed_target = {
        ngram: prob * (target_counts[ngram] + 2) / (prob * target_counts.total() + 2)
        for ngram, prob in raw_probs.items()
    }

    def score(text):
        ratios = [
            smoothed_target[ngram] / sum(smoothed_target.values()) / raw_probs[ngram]
            for ngram in grams_of(text)
        ]
        return fmean(map(math.log, ratios or [1]))

    model = ImportanceModel.fit(
        make_corpus(spark, target), make_corpus(spark, raw), prior_count=2
    )
    weights = values_by_id(model.weigh(make_corpus(spark, raw)), "log_weight")
    assert weights == pytest.approx([score(text) * NGRAMS_PER_PASSAGE for text in raw])


def test_short_high_quality_text_outweighs_long_mixed_quality_text(spark):
    high_quality = "the river rose and fell. "
    spam = "BUY now!!! "
    docs = make_corpus(
        spark, [high_quality, (9 * high_quality + spam) * 200, spam * 5_000]
    )
    model = ImportanceModel.fit(make_corpus(spark, [high_quality * 50]), docs)
    short_weight, long_weight, spam_weight = values_by_id(
        model.weigh(docs), "log_weight"
    )
    assert short_weight > long_weight > 0 > spam_weight


def test_rows_are_sampled_in_proportion_to_weight(spark):
    log_weight = F.when(F.col("id") % 2 == 0, math.log(3)).otherwise(0.0)
    docs = spark.range(40_000).select(
        F.col("id").alias("doc_id"), log_weight.alias("log_weight")
    )
    selected = collect_rows(resample(docs, 0.05).filter("selected"))
    assert sorted(row["rank"] for row in selected) == list(range(2_000))
    assert sum(row["doc_id"] % 2 == 0 for row in selected) / 2_000 == pytest.approx(
        0.75, abs=0.03
    )
    assert_same_rows(resample(docs.repartition(7), 0.05).filter("selected"), selected)


def test_target_corpus_is_bounded_sample_of_high_quality_docs(spark):
    label_rows = [
        (0, 1, 0),
        (0, 1, 0),
        (1, 1, None),
        (2, 1, 1),
        (3, 0, 0),
        (4, None, 0),
        (None, 1, 0),
    ]
    labels = create_dataframe(spark, label_rows, "doc_id long, quality int, toxic int")
    docs = make_corpus(spark, list("abcdef"))
    assert values_by_id(select_target_corpus(docs, labels), "text") == ["a", "b"]
    assert (
        select_target_corpus(
            docs, labels.dropna(subset="doc_id"), max_documents=1
        ).count()
        == 1
    )


def test_predicts_held_out_quality_labels(spark, sample_dir):
    docs = read_documents(spark, sample_dir)
    labels = read_labels(spark, sample_dir)
    is_held_out = F.col("doc_id") % 3 == 0
    model = ImportanceModel.fit(
        select_target_corpus(docs, labels.filter(~is_held_out)), docs
    )
    eval_docs = model.weigh(docs).join(labels.filter(is_held_out), "doc_id")
    positive_rates = dict(
        eval_docs.groupBy("quality")
        .agg(F.avg(F.col("like_target").cast("int")))
        .collect()
    )
    assert positive_rates[1] >= 0.95 and positive_rates[0] <= 0.1


def test_resampling_filters_held_out_low_quality_and_toxic_docs_without_length_bias(
    spark, large_dir
):
    docs = read_documents(spark, large_dir)
    labels = read_labels(spark, large_dir)
    is_held_out = F.col("doc_id") % 3 == 1
    model = ImportanceModel.fit(
        select_target_corpus(docs, labels.filter(~is_held_out)), docs
    )
    eval_docs = resample(model.weigh(docs).drop("text"), 0.5).join(
        labels.filter(is_held_out), "doc_id"
    )
    category = F.when(F.col("quality") == 0, "junk").when(F.col("toxic") == 1, "toxic")
    category = category.when(F.col("n_chars") < 1_500, "short").otherwise("long")
    selection_rates = dict(
        eval_docs.groupBy(category).agg(F.avg(F.col("selected").cast("int"))).collect()
    )
    assert selection_rates["junk"] <= 0.05 and selection_rates["toxic"] <= 0.2
    assert selection_rates["short"] == pytest.approx(selection_rates["long"], abs=0.1)


def test_handles_edge_cases(odd_docs, no_docs):
    model = ImportanceModel.fit(odd_docs.filter("doc_id = 6"), odd_docs)
    result = resample(model.weigh(odd_docs), 0.1)
    assert_rows_preserved(result)
    rows = collect_rows(result)
    assert sorted(row["rank"] for row in rows) == list(range(len(EDGE_CASE_ROWS)))
    assert [row["doc_id"] for row in rows if row["selected"]] == [6, 6]
    blank_rows = [row for row in rows if not (row["text"] or "").strip()]
    assert all(
        row["log_weight"] == row["score"] == 0 and not row["like_target"]
        for row in blank_rows
    )
    empty_model = ImportanceModel.fit(no_docs, no_docs)
    assert not empty_model.log_ratios.any()
    assert not ImportanceModel.fit(no_docs, odd_docs).log_ratios.any()
    assert resample(empty_model.weigh(no_docs), 0.5).isEmpty()


def test_quality_sample(spark, sample_dir):
    selected = quality_sample(spark, sample_dir).filter("selected")
    selected = collect_rows(
        selected.join(read_labels(spark, sample_dir), "doc_id", "left")
    )
    assert len(selected) == 500 and not any(row["quality"] == 0 for row in selected)
