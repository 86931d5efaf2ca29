"""Tests for decontamination, comparing phrase and proximity search with a brute-force scan."""

import random

import pytest
from pyspark.sql import functions as F

from newsloom.llm.decontamination import (
    benchmark_matches,
    contamination,
    drop_contaminated,
)
from newsloom.llm.phrase_index import PhraseIndex
from newsloom.llm.queries import benchmark_overlap
from newsloom.llm.queries_sql import EXACT_BENCHMARK_OVERLAP
from newsloom.session import create_dataframe
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    assert_rows_preserved,
    make_corpus,
    run_corpus_sql,
    make_random_text,
)
from tests.support.frames import assert_same_rows


def make_benchmark(spark, items):
    return create_dataframe(spark, items, "item_id long, text string")


def brute_force_matches(texts, items, window, slop):
    def find_match_end(words, start, phrase):
        pos = start
        for term in phrase[1:]:
            pos = (
                words.index(term, pos + 1)
                if term in words[pos + 1 :]
                else len(words) + 99
            )
        return pos + 1

    for item_id, item in enumerate(map(str.split, items)):
        phrases = {
            tuple(item[i : i + window]) for i in range(max(len(item) - window + 1, 1))
        }
        for doc_id, words in enumerate(map(str.split, texts)):
            for phrase in phrases:
                for start in (
                    pos for pos, word in enumerate(words) if word == phrase[0]
                ):
                    end = find_match_end(words, start, phrase)
                    if (gaps := end - start - len(phrase)) <= slop:
                        yield dict(
                            doc=doc_id, item_id=item_id, start=start, end=end, gaps=gaps
                        )


@pytest.mark.parametrize("slop, limits", [(0, None), (2, None), (1, "little_fits")])
def test_matches_equal_brute_force_on_small_vocabulary(spark, request, slop, limits):
    if limits:
        request.getfixturevalue(limits)
    rng = random.Random(slop)
    texts = [
        make_random_text(rng.randrange(60), seed, vocabulary=5) for seed in range(25)
    ] + ["w1 " * 30]
    items = [make_random_text(n, 100 + n, vocabulary=6) for n in range(1, 12)] + [
        "w1 w1 w1 w1 w1"
    ] * 2
    index = PhraseIndex.build(make_corpus(spark, texts))
    actual = benchmark_matches(index, make_benchmark(spark, enumerate(items)), 4, slop)
    assert_same_rows(actual, list(brute_force_matches(texts, items, 4, slop)))


def test_saved_index_reports_exact_and_near_matches(spark, tmp_path):
    item = "Is it Été in one two three four five six seven eight"
    texts = [
        f"before: {item.replace('Is it', 'IS -- IT')}; after",
        item.replace("three", "three and a"),
        item.replace("Été", "été"),
        "only one two three four five six seven eight",
        "Yes? yes!",
    ]
    PhraseIndex.build(make_corpus(spark, texts), str(tmp_path / "index"))
    benchmark = make_benchmark(
        spark, [(10, item), *[(9, item)] * 2, (3, "YES"), (4, "..."), (5, None)]
    )
    report = contamination(PhraseIndex.load(spark, str(tmp_path / "index")), benchmark)
    assert sorted(map(tuple, report.collect())) == [
        (0, 14, 12, [9, 10], [9, 10]),
        (1, 14, 0, [], [9, 10]),
        (2, 12, 0, [], []),
        (3, 9, 0, [], []),
        (4, 2, 2, [3], [3]),
    ]


def test_handles_edge_cases(spark, odd_docs, no_docs):
    benchmark = make_benchmark(
        spark, [(1, LONG_TEXT[-90:]), (None, "the first"), (2, "same row")]
    )
    benchmark = benchmark.withColumns(
        dict.fromkeys(["terms", "phrase"], F.lit("clash"))
    )
    clean = [row for row in EDGE_CASE_ROWS if row[0] not in (5, 6, 8)]
    assert_rows_preserved(drop_contaminated(odd_docs, benchmark), clean)

    index = PhraseIndex.build(odd_docs)
    report = {row.doc_id: row[1:] for row in contamination(index, benchmark).collect()}
    assert report.keys() == {row[0] for row in EDGE_CASE_ROWS}
    assert report[1] == report[2] == report[3] == (0, 0, [], [])
    assert (report[6], report[8]) == ((14, 2, [2], [2]), (9, 2, [], []))
    assert contamination(index, benchmark.limit(0)).filter("n_hit > 0").isEmpty()
    assert drop_contaminated(no_docs, benchmark).isEmpty()


def test_benchmark_overlap(spark, small_dir, plans):
    expected = run_corpus_sql(small_dir, EXACT_BENCHMARK_OVERLAP)
    assert any(row["contaminated"] for row in expected)
    assert_same_rows(benchmark_overlap(spark, small_dir).drop("n_near_items"), expected)
    assert not any(
        "Python" in plan.toString() or "Arrow" in plan.toString() for plan in plans
    )
