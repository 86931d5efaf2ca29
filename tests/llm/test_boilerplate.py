"""Tests for per-host boilerplate removal."""

from newsloom.functions.urls import url_host
from newsloom.llm.boilerplate import BoilerplateRule
from newsloom.llm.queries import texts_without_boilerplate
from newsloom.llm.queries_sql import TEXTS_WITHOUT_BOILERPLATE
from newsloom.session import create_dataframe
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    assert_rows_preserved,
    run_corpus_sql,
    values_by_id,
)
from tests.support.frames import assert_same_rows, get_executed_plan

MAJORITY_PAGES_RULE = BoilerplateRule(max_share=0.5, min_pages=2)


def pages(spark, rows):
    rows_with_ids = [(doc_id, *row) for doc_id, row in enumerate(rows)]
    return create_dataframe(
        spark, rows_with_ids, "doc_id long, source string, text string"
    ).repartition(3)


def test_removes_only_lines_above_per_host_frequency_threshold(spark):
    cases = [
        ("a", "Menu\n\none\nhalf\nMenu", "\none\nhalf", 2),
        ("a", " Menu\r\n\ntwo \nhalf\ntwo ", "\ntwo \nhalf\ntwo ", 1),
        ("a", "Menu", "", 1),
        ("a", None, None, 0),
        ("b", "Menu\nMenu\nMenu", "Menu\nMenu\nMenu", 0),
        (None, "Note\nthree", "three", 1),
        (None, "Note\nMenu\n", "Menu\n", 1),
        ("", "Note", "Note", 0),
    ]
    docs = pages(spark, [case[:2] for case in cases])
    stripped = (
        MAJORITY_PAGES_RULE.strip(docs)
        .orderBy("doc_id")
        .select("text", "n_dropped_lines")
    )
    assert stripped.collect() == [case[2:] for case in cases]
    assert set(MAJORITY_PAGES_RULE.lines(docs).drop("line").collect()) == {
        ("a", 3, 0.75),
        (None, 2, 1.0),
    }
    assert values_by_id(MAJORITY_PAGES_RULE.keep_content(docs), "doc_id") == [
        0,
        1,
        3,
        4,
        5,
        6,
        7,
    ]


def test_strips_by_url_host_with_skewed_host_and_long_duplicates(spark, little_fits):
    skewed_rows = [(f"http://Hot.example/{i}", f"Menu\npage {i}") for i in range(200)]
    long_rows = [
        (f"https://long.example:1/{i}", f"{LONG_TEXT}\npage {i}")
        for i in range(200, 203)
    ]
    stripped = BoilerplateRule(host=url_host("source")).strip(
        pages(spark, skewed_rows + long_rows)
    )
    assert values_by_id(stripped, "text") == [f"page {i}" for i in range(203)]


def test_handles_edge_cases(odd_docs, no_docs):
    assert_rows_preserved(BoilerplateRule().strip(odd_docs))
    two_page_rule = BoilerplateRule(min_pages=2)
    assert_rows_preserved(
        two_page_rule.keep_content(odd_docs), [r for r in EDGE_CASE_ROWS if r[0] != 6]
    )
    assert BoilerplateRule().strip(no_docs).isEmpty()


def test_texts_without_boilerplate(spark, sample_dir):
    result = texts_without_boilerplate(spark, sample_dir)
    expected = run_corpus_sql(sample_dir, TEXTS_WITHOUT_BOILERPLATE)
    assert any(
        row["n_dropped_lines"] for row in expected
    ) and "Python" not in get_executed_plan(result)
    assert_same_rows(result, expected)
