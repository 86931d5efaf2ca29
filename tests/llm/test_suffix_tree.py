"""Test the suffix tree model against a dictionary-based reference implementation."""

import math
import random
from collections import Counter, defaultdict

import pyarrow as pa
import pytest

from newsloom.llm import batches, runs
from newsloom.llm.queries import text_likelihoods
from newsloom.llm.queries_sql import UNIGRAM_LIKELIHOODS
from newsloom.llm.suffix_tree import SuffixTreeModel, TreeSettings
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_corpus,
    run_corpus_sql,
    make_random_text,
    values_by_id,
)
from tests.support.frames import (
    assert_same_rows,
    select_columns,
    collect_rows,
    get_node_row_counts,
)


class ReferenceSuffixTree:
    """Reference model with word tuples as contexts. An empty token starts and ends every text."""

    def __init__(self, texts, settings):
        self.settings = settings
        self.following = defaultdict(Counter)
        for text in texts:
            for history, token in self.steps(text):
                for start in range(len(history) + 1):
                    self.following[history[start:]][token] += 1
        informative = [
            context for context in self.following if context and self.differs(context)
        ]
        self.states = {
            (),
            *(context[i:] for context in informative for i in range(len(context))),
        }

    def steps(self, text):
        tokens = ("", *(text or "").lower().split(), "")
        depth = self.settings.max_depth
        return [
            (tokens[max(i - depth, 0) : i], tokens[i]) for i in range(1, len(tokens))
        ]

    def listed(self, context):
        counts = self.following[context]
        discount = self.settings.discount
        frequent = [
            token for token, n in counts.items() if n >= self.settings.min_count
        ]
        return {
            token: (counts[token] - discount) / counts.total() for token in frequent
        }

    def probability(self, context, token):
        if not context:
            counts = self.following[()]
            return (counts[token] + 1) / (counts.total() + len(counts) + 1)
        explicit_probs = self.listed(context)
        if token in explicit_probs:
            return explicit_probs[token]
        backoff_norm = 1 - sum(
            self.probability(context[1:], other) for other in explicit_probs
        )
        return (
            (1 - sum(explicit_probs.values()))
            * self.probability(context[1:], token)
            / backoff_norm
        )

    def distribution(self, context):
        return [
            self.probability(context, token)
            for token in [*self.following[()], "unknown"]
        ]

    def differs(self, context):
        if not (explicit_probs := self.listed(context)):
            return False
        prob_pairs = zip(self.distribution(context), self.distribution(context[1:]))
        weighted_kl = self.following[context].total() * sum(
            p * math.log(p / q) for p, q in prob_pairs
        )
        return weighted_kl >= self.settings.min_divergence * len(explicit_probs)

    def score(self, text):
        def find_state(history):
            return history if history in self.states else find_state(history[1:])

        return sum(
            math.log10(self.probability(find_state(h), token))
            for h, token in self.steps(text)
        )


def make_sentences(n, seed):
    """Generate texts of independent phrases; the word before `of the` determines the one after."""
    rng = random.Random(seed)
    phrases = ["bank of the river", "end of the day", *"a b c d e f".split()]
    return [
        f"{' '.join(rng.choices(phrases, k=12))} {make_random_text(1, i, 200)}"
        for i in range(n)
    ]


@pytest.mark.parametrize(
    "settings",
    [TreeSettings(), TreeSettings(2, hot_share=0.006), TreeSettings(4, hot_share=1)],
)
def test_scores_match_reference_tree(spark, settings, monkeypatch):
    monkeypatch.setattr(batches, "SLICE_BYTES", 500)
    monkeypatch.setattr(runs, "RUNS_PER_SHARD", 100)
    training_texts = [*make_sentences(150, 1), *[None] * 5]
    texts = [*make_sentences(20, 2), "", "NEVER seen of the"]
    reference = ReferenceSuffixTree(training_texts, settings)
    assert all(
        sum(reference.distribution(state)) == pytest.approx(1)
        for state in reference.states
    )

    model = SuffixTreeModel.fit(make_corpus(spark, training_texts), settings)
    states = [
        tuple(row["context"].decode().split(" "))
        for row in collect_rows(model.contexts)
    ]
    assert sorted([(), *states]) == sorted(reference.states)
    deepest = {
        c
        for c in reference.following
        if len(c) == settings.max_depth and reference.listed(c)
    }
    assert deepest - set(states)
    scores = values_by_id(model.score(make_corpus(spark, texts)), "score")
    assert scores == pytest.approx([reference.score(text) for text in texts])


def test_ngram_seen_four_times_is_retained_in_large_corpus(spark):
    model = SuffixTreeModel.fit(
        make_corpus(spark, ["red fox"] * 4 + ["x " * 100_000] * 21)
    )
    (score,) = values_by_id(model.score(make_corpus(spark, ["red fox"])), "score")
    assert score == pytest.approx(math.log10(3.25 / 25 * 3.25 / 4 * 3.25 / 4))


def test_uses_longer_context_when_informative(spark):
    model = SuffixTreeModel.fit(make_corpus(spark, make_sentences(150, 1)))
    texts = ["bank of the river end of the day", "bank of the day end of the river"]
    original, swapped = sorted(model.score(make_corpus(spark, texts)).collect())
    assert original.base_score == pytest.approx(swapped.base_score)
    assert original.score > swapped.score + 3


def test_join_emits_at_most_one_row_per_shard(spark, plans):
    texts = make_corpus(spark, make_sentences(150, 1))
    assert (
        len(
            collect_rows(
                SuffixTreeModel.fit(texts, TreeSettings(hot_share=1)).score(texts)
            )
        )
        == 150
    )
    (n_rows,) = get_node_row_counts(
        plans[-1], "FlatMapCoGroupsInArrow", "pythonNumRowsReceived"
    )
    assert 0 < n_rows <= runs.shard_count(spark, 0)


def test_scoring_uses_one_python_worker_per_task_and_fit_avoids_sort_merge_join(
    spark, little_fits, plans
):
    texts = make_corpus(spark, make_sentences(30, 1))
    model = SuffixTreeModel.fit(texts, TreeSettings(hot_share=0.05))
    assert len(collect_rows(model.score(texts))) == 30
    *fit_plans, score_plan = (plan.toString() for plan in plans)
    assert max(stage.count("InArrow") for stage in score_plan.split("Exchange")) == 1
    assert not any("SortMergeJoin" in plan for plan in fit_plans)


def test_splits_tokens_on_ascii_whitespace_only():
    texts = ["", " \t\n", "  Two\v\f\rWORDS ", "É\x1c\x85\xa0\u2003\0B", "last"]
    expected = [[*text.encode().lower().split(), runs.END] for text in texts]
    tokens, n_tokens = runs.split_tokens(pa.array(["before", *texts])[1:])
    assert tokens.to_pylist() == [
        token for doc_tokens in expected for token in doc_tokens
    ]
    assert n_tokens.tolist() == list(map(len, expected))


def test_edge_case_rows(odd_docs, no_docs):
    model = SuffixTreeModel.fit(odd_docs)
    rows = collect_rows(model.score(odd_docs))
    lengths = [len((row[1] or "").encode().split()) + 1 for row in EDGE_CASE_ROWS]
    assert sorted(row["n_tokens"] for row in rows) == sorted(lengths)
    assert model.n_tokens == sum(lengths)
    assert all(
        row["n_known"] == row["n_tokens"] and -1e6 < row["score"] < 0 for row in rows
    )
    assert model.score(no_docs).isEmpty()
    empty_model_scores = SuffixTreeModel.fit(no_docs).score(odd_docs)
    assert set(
        empty_model_scores.select("n_known", "base_score", "score").collect()
    ) == {(0, 0, 0)}


def test_text_likelihoods(spark, sample_dir):
    rows = collect_rows(text_likelihoods(spark, sample_dir))
    expected = run_corpus_sql(sample_dir, UNIGRAM_LIKELIHOODS)
    assert_same_rows(select_columns(rows, *expected[0]), expected)
    gains = [row["score"] - row["base_score"] for row in rows if row["held_out"]]
    assert sum(gain > 0 for gain in gains) >= 0.8 * len(gains)
