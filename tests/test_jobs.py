"""Tests for batch job output, rerun behaviour and approximate reports."""

import json
from collections import defaultdict
from math import ceil, floor

import pytest
from pyspark.sql import functions as F

from newsloom import schemas
from newsloom.jobs import crawl, store
from newsloom.operators import messages, versions
from newsloom.plans import scoring, scoring_sql, store_sql, terms, terms_sql
from newsloom.plans import store as store_queries
from newsloom.plans.archive import Archive
from newsloom.sources.topics import FolderTopic
from tests.support import brute_force as slow
from tests.support.frames import (
    assert_same_rows,
    select_columns,
    collect_rows,
    run_duckdb_sql,
    read_table_rows,
)


@pytest.fixture
def archive(spark, odd_dir):
    return Archive(spark, odd_dir)


def test_crawl_rerun_appends_to_store_and_reports_dropped_items(spark, archive):
    document_store = archive.output("store", schemas.DOCUMENT_SCHEMA)
    site_crawl = archive.crawl()
    for _ in range(2):
        crawl.store_crawl(site_crawl, document_store, archive.dropped)
    items = slow.ReferenceCrawl(archive.data_dir).items * 2
    stored_rows = collect_rows(document_store.read(spark))
    assert_same_rows(
        select_columns(stored_rows, *slow.ITEM_FIELDS),
        list(filter(slow.is_complete, items)),
    )
    assert len({row["doc_id"] for row in stored_rows}) == len(stored_rows)
    expected = [
        dict(
            link=item["link"],
            missing=[name for name in slow.ITEM_FIELDS if not item[name]],
        )
        for item in items
        if not slow.is_complete(item)
    ]
    assert_same_rows(archive.dropped.read(spark), expected)


def test_store_new_articles_is_idempotent(spark, archive):
    document_store = archive.output("store", schemas.DOCUMENT_SCHEMA)
    site_crawl = archive.crawl()
    crawl.store_new_articles(site_crawl, document_store, archive.dropped)
    stored_rows = collect_rows(document_store.read(spark))
    dropped_rows = collect_rows(archive.dropped.read(spark))
    crawl.store_new_articles(site_crawl, document_store, archive.dropped)
    assert stored_rows and dropped_rows
    assert_same_rows(document_store.read(spark), stored_rows)
    assert_same_rows(archive.dropped.read(spark), dropped_rows)


def test_custom_stages_run_in_configured_order(spark, archive):
    topic = FolderTopic(archive.output_path("topic"))
    custom_stages = {
        "only film": lambda df: df.filter(F.col("category") == "film"),
        "refile": lambda df: df.withColumn("category", F.lit("cinema")),
    }
    stage_order = {"publish": 300, "refile": 20, "only film": 3}
    crawl.run_crawl(
        archive.crawl(),
        crawl.StageSettings(stage_order, topic=topic, custom=custom_stages),
    )
    film_items = [
        item
        for item in slow.ReferenceCrawl(archive.data_dir).items
        if item["category"] == "film"
    ]
    published_df = messages.decode(topic.read(spark)).select(*slow.ITEM_FIELDS)
    assert_same_rows(
        published_df, [{**item, "category": "cinema"} for item in film_items]
    )


def test_stage_without_sink_raises():
    with pytest.raises(ValueError, match="publish, store"):
        crawl.build_stages(
            crawl.StageSettings({"store": 1, "publish": 2, "pass": 3}), "crawler"
        )


def test_merge_rerun_leaves_documents_unchanged(spark, archive):
    path = archive.output_path("articles")
    first_run_rows = collect_rows(
        store.merge_topic(spark, archive.topic, path, archive.quarantine).read(spark)
    )
    assert {row["action"] for row in first_run_rows} == {"inserted"}
    second_run_df = store.merge_topic(
        spark, archive.topic, path, archive.quarantine
    ).read(spark)
    assert_same_rows(
        second_run_df, [{**row, "action": "unchanged"} for row in first_run_rows]
    )
    expected_quarantined = run_duckdb_sql(
        archive.data_dir, store_sql.QUARANTINE_MESSAGES
    )
    assert_same_rows(archive.quarantine.read(spark), expected_quarantined)


def test_compaction_is_idempotent(spark, archive):
    compacted_df = store.compact_store(
        spark, archive.store, archive.output_path("compacted")
    ).read(spark)
    documents_df = compacted_df.drop("n_copies", "first_doc_id")
    assert_same_rows(
        versions.deduplicate_articles(documents_df).select(*documents_df.columns),
        documents_df,
    )


def test_republish_store(spark, data_dir):
    documents = read_table_rows(data_dir, "news_docs")
    rows = collect_rows(store_queries.republish_store(spark, data_dir))
    assert_same_rows(select_columns(rows, "doc_id", *slow.ITEM_FIELDS), documents)
    for row in rows:
        fields = {
            name.removesuffix("_text"): row[name]
            for name in (*slow.ITEM_FIELDS, "spider")
        }
        non_null_fields = {
            name: value for name, value in fields.items() if value is not None
        }
        assert json.loads(row["msg_value"]) == non_null_fields
        assert row["field_names"] == sorted(non_null_fields)
        assert (row["topic"], row["msg_key"], row["spider"]) == (
            "news",
            None,
            "gazette",
        )


def is_near_quantile(value, sorted_values, quantile):
    """Return whether the value matches the quantile within a rank error of 0.5% of the row count."""
    low = floor((quantile - 0.005) * len(sorted_values))
    high = ceil((quantile + 0.005) * len(sorted_values))
    return any(
        value == pytest.approx(candidate, abs=1e-9)
        for candidate in sorted_values[max(low - 1, 0) : high]
    )


def test_approx_vocabulary_size(spark, data_dir):
    exact_rows = run_duckdb_sql(data_dir, terms_sql.EXACT_VOCABULARY_SIZES)
    rows = collect_rows(terms.approx_vocabulary_size(spark, data_dir))
    exact_columns = "scope", "category", "n_docs"
    assert_same_rows(
        select_columns(rows, *exact_columns), select_columns(exact_rows, *exact_columns)
    )
    exact_by_group = {(row["scope"], row["category"]): row for row in exact_rows}
    for row in rows:
        for name in ("n_terms", "n_links"):
            assert row[name] == pytest.approx(
                exact_by_group[row["scope"], row["category"]][name], rel=0.03
            )


def test_approx_length_quantiles(spark, data_dir):
    exact_rows = run_duckdb_sql(data_dir, terms_sql.SORTED_ARTICLE_LENGTHS)
    lengths_by_category = {row["category"]: row["lengths"] for row in exact_rows}
    rows = collect_rows(terms.approx_length_quantiles(spark, data_dir))
    assert len(rows) == len(lengths_by_category)
    for row in rows:
        sorted_lengths = lengths_by_category[row["category"]]
        assert (row["n_docs"], row["max_words"]) == (
            len(sorted_lengths),
            sorted_lengths[-1],
        )
        assert all(
            is_near_quantile(row[f"p{p}"], sorted_lengths, p / 100)
            for p in (50, 90, 99)
        )


def test_cluster_outliers(spark, data_dir):
    distances_by_cluster = defaultdict(dict)
    for row in run_duckdb_sql(data_dir, scoring_sql.SCORE_STORED_ARTICLES):
        distances_by_cluster[row["prediction"]][row["doc_id"]] = row["distance"]
    rows = collect_rows(scoring.cluster_outliers(spark, data_dir))
    for cluster_no, distances in distances_by_cluster.items():
        outliers = [row for row in rows if row["cluster_no"] == cluster_no]
        (threshold,) = {row["threshold"] for row in outliers}
        assert is_near_quantile(threshold, sorted(distances.values()), 0.99)
        expected = {
            doc_id: distance
            for doc_id, distance in distances.items()
            if distance >= threshold - 1e-12
        }
        assert {row["doc_id"]: row["distance"] for row in outliers} == pytest.approx(
            expected
        )
