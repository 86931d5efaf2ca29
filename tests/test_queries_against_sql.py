"""Check that every query with a reference SQL statement matches that statement's result in DuckDB."""

import pytest

from newsloom.plans import (
    crawl,
    crawl_sql,
    scoring,
    scoring_sql,
    store,
    store_sql,
    streams,
    streams_sql,
    terms,
    terms_sql,
    words,
    words_sql,
)
from tests.support.frames import assert_same_rows, run_duckdb_sql

MODULES = [
    (crawl, crawl_sql),
    (store, store_sql),
    (terms, terms_sql),
    (scoring, scoring_sql),
    (words, words_sql),
    (streams, streams_sql),
]
QUERIES_WITH_SQL = {
    name: (query, getattr(sql_module, name.upper()))
    for query_module, sql_module in MODULES
    for name, query in vars(query_module).items()
    if callable(query) and hasattr(sql_module, name.upper())
}
# Queries that broadcast a table if it is small enough.
SIZE_DEPENDENT_QUERIES = [
    "article_keywords",
    "article_vectors",
    "category_keywords",
    "cluster_top_terms",
    "context_word_pairs",
    "month_keywords",
    "nearest_words",
    "search_articles",
    "semantic_search",
    "stream_search_alerts",
    "tfidf_weights",
]


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(spark, data_dir, name):
    query, sql = QUERIES_WITH_SQL[name]
    expected = run_duckdb_sql(data_dir, sql)
    assert expected
    result_df = query(spark, data_dir)
    assert result_df.columns == list(expected[0])
    assert_same_rows(result_df, expected)


@pytest.mark.parametrize("name", SIZE_DEPENDENT_QUERIES)
def test_query_matches_reference_sql_without_broadcast(
    spark, odd_dir, little_fits, name
):
    query, sql = QUERIES_WITH_SQL[name]
    assert_same_rows(query(spark, odd_dir), run_duckdb_sql(odd_dir, sql))
