"""Test every named query on empty input, and check scans and shuffles in physical plans."""

import re

import pytest

from newsloom import schemas
from newsloom.operators import pages
from newsloom.operators.tfidf import TermIndex
from newsloom.plans import crawl, scoring, store, terms, words
from newsloom.plans.archive import Archive
from newsloom.plans.catalogue import discover_queries
from newsloom.session import create_dataframe
from tests.support.frames import (
    get_executed_plan,
    collect_rows,
    get_node_row_counts,
    shuffled_columns,
)
from tests.support.odd_archive import START

# These reports return one row per bucket, size, cluster or scope even when there are no documents.
EMPTY_INPUT_ROW_COUNTS = {
    "approx_vocabulary_size": 1,
    "bucket_collisions": 5,
    "bucket_idf": 20,
    "cluster_quality": 10,
    "refine_saved_centres": 10,
}


@pytest.mark.parametrize("name", discover_queries())
def test_query_handles_empty_archive(spark, empty_dir, name):
    result_df = discover_queries()[name](spark, empty_dir)
    assert len(collect_rows(result_df)) == EMPTY_INPUT_ROW_COUNTS.get(name, 0)


def test_category_scan_uses_predicate_pushdown_and_column_pruning(spark, sample_dir):
    plan = get_executed_plan(store.ingest_category_corpus(spark, sample_dir))
    assert "EqualTo(category,asia)" in plan
    assert (
        "ReadSchema: struct<doc_id:string,category:string,article:array<string>>"
        in plan
    )
    assert "Exchange" not in plan


@pytest.mark.parametrize(
    "query",
    [
        terms.hashed_term_counts,
        terms.term_idf,
        scoring.cluster_exemplars,
        words.article_vectors,
    ],
)
def test_each_article_is_tokenised_once(spark, sample_dir, query):
    assert (
        len(
            re.findall(r"lower\(collate\(", get_executed_plan(query(spark, sample_dir)))
        )
        == 1
    )


def test_scoring_is_single_pass_without_shuffle(spark, sample_dir):
    archive = Archive(spark, sample_dir)
    scored_df = archive.models.load(spark).score(archive.read("news_docs"))
    plan = get_executed_plan(scored_df.select("doc_id", "prediction", "distance"))
    assert "Exchange" not in plan and plan.count("ArrowEvalPython") == 1
    assert "ReadSchema: struct<doc_id:string,article:array<string>>" in plan


@pytest.mark.parametrize(
    "query", [crawl.page_items, crawl.crawl_to_store, crawl.link_depths]
)
def test_html_column_is_not_shuffled(spark, odd_dir, little_fits, plans, query):
    assert collect_rows(query(spark, odd_dir))
    exchange_columns = set().union(*map(shuffled_columns, plans))
    assert "url" in exchange_columns and "html" not in exchange_columns


def test_repeatedly_fetched_url_is_parsed_once(spark, monkeypatch):
    def extract_spy(df, selectors):
        parsed_html.extend(row.html for row in df.collect())
        return original_extract(df, selectors)

    parsed_html, original_extract = [], pages.extract
    monkeypatch.setattr(pages, "extract", extract_spy)
    fetch_rows = [
        (i, f"page {i}" if i < 50 else "hot", START, 200, f"<p>{i}") for i in range(350)
    ]
    fetches_df = create_dataframe(spark, fetch_rows, schemas.FETCH_SCHEMA)
    items_df = pages.extract_selected_fetches(
        fetches_df, pages.get_latest_fetches(fetches_df), pages.ITEM_SELECTORS
    )
    assert len(parsed_html) == items_df.count() == 51 and "<p>349" in parsed_html


def test_tfidf_normalisation_avoids_corpus_self_join(spark, odd_dir, any_limits):
    result_df = terms.tfidf_weights(spark, odd_dir)
    assert "tally" not in shuffled_columns(
        result_df._jdf.queryExecution().executedPlan()
    )
    if any_limits == "much_fits":
        assert (
            "Exchange" not in get_executed_plan(result_df)
            and get_executed_plan(result_df).count("Generate") == 1
        )


def test_document_keywords_explodes_only_top_terms(spark, plans):
    documents = [
        (1, [" ".join(f"w{i:03}" for i in [*range(300), 200])]),
        (2, ["w000"]),
        (3, None),
    ]
    index = TermIndex(
        create_dataframe(spark, documents, "doc_id int, article array<string>"), []
    )
    keywords = sorted(
        tuple(row.values())[:3] for row in collect_rows(index.document_keywords(2))
    )
    assert keywords == [(1, 1, "w200"), (1, 2, "w001"), (2, 1, "w000")]
    assert max(get_node_row_counts(plans[-1], "Generate", "numOutputRows")) == 3
