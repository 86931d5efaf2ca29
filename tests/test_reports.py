"""Test reports on small synthetic datasets against hand-computed results."""

from datetime import date, timedelta
from math import log

import pytest

from newsloom.operators.classify import CategoryClassifier
from newsloom.plans import crawl, store, terms, words
from newsloom.plans.archive import Archive
from newsloom.session import create_dataframe
from tests.support import odd_archive
from tests.support.frames import assert_same_rows, get_node_row_counts
from tests.support.odd_archive import START

DAYS = [START + timedelta(days=n) for n in range(4)]
VECTORS = [("river", [1.0] * 16), ("rain", [0.0] * 16)]


@pytest.fixture
def archive_of(tmp_path):
    def write(**tables):
        return odd_archive.write(tmp_path, {"stop_words": [("the",)], **tables})

    return write


@pytest.fixture
def assert_report(spark, archive_of):
    def check(query, expected, **tables):
        result = query(spark, archive_of(**tables))
        assert_same_rows(
            result, [dict(zip(result.columns, row, strict=True)) for row in expected]
        )

    return check


def make_documents(*items):
    """Build document rows with ascending IDs in input order. Missing fields default to null."""
    fields = "link", "category", "title", "author", "date"
    return [
        (f"{i:024x}", *map(item.get, fields), [item.get("text")])
        for i, item in enumerate(items)
    ]


def test_fetch_log_health(assert_report):
    responses = [
        (200, "page"),
        (200, None),
        (404, "page"),
        (503, None),
        (None, None),
        (301, ""),
    ]
    fetches = [
        (i, f"http://A.example/{i % 2}", DAYS[0], *response)
        for i, response in enumerate(responses)
    ]
    fetches += [
        fetches[0],
        (9, "no host", DAYS[2] - timedelta(microseconds=1), 200, ""),
    ]
    expected = [
        ("a.example", date(2016, 1, 4), 6, 2, 1, 1, 1, 1, 2),
        (None, date(2016, 1, 5), 1, 1, 1, 0, 0, 0, 0),
    ]
    assert_report(crawl.fetch_log_health, expected, crawl_pages=fetches)


def test_refetched_pages_counts_revert_as_change(assert_report):
    bodies = {"back": "ABA", "settled": "ABBB", "steady": "AA", "once": "A"}
    attempts = [
        (url, *response)
        for url in bodies
        for response in zip(DAYS, [200] * 4, bodies[url])
    ]
    fetches = [
        (i, *attempt)
        for i, attempt in enumerate([*attempts, ("steady", DAYS[3], 500, "B")])
    ]
    expected = [
        ("back", 3, 2, DAYS[0], DAYS[2], DAYS[2]),
        ("settled", 4, 2, DAYS[0], DAYS[3], DAYS[1]),
        ("steady", 2, 1, DAYS[0], DAYS[1], None),
    ]
    assert_report(crawl.refetched_pages, expected, crawl_pages=fetches * 2)


def test_article_revisions(assert_report):
    items = [
        dict(link="a", title="Old", text="x"),
        *[dict(link="a", title="New", text="x")] * 2,
    ]
    items += [dict(link="b", author=None), dict(link="b", author="", text="y")]
    items += [
        *[dict(link="same", title="T")] * 2,
        dict(link="", title="1"),
        dict(link=""),
    ]
    expected = [("a", 3, 2, ["title"]), ("b", 2, 2, ["author", "article"])]
    assert_report(store.article_revisions, expected, news_docs=make_documents(*items))


@pytest.mark.parametrize("n_copies", [1, 200])
def test_month_keywords_deduplicates_by_link(assert_report, n_copies):
    january = {"date": "January 1, 2015"}
    march = {"date": "March 9, 2015"}
    items = [dict(january, link="notices", text="withdrawn")]
    items += [dict(january, link="notices", text="notice news")] * n_copies
    items += [dict(january, text="the snow, snow news")] * 2
    items += [dict(march, text="thaw news"), dict(text="undated")]
    expected = [
        ("2015-01", 1, "snow", 2, 1.5, 2 * log(4 / 3)),
        ("2015-01", 2, "notice", 1, 0.75, log(4 / 3)),
        ("2015-03", 1, "thaw", 1, 0.25, log(4)),
    ]
    assert_report(terms.month_keywords, expected, news_docs=make_documents(*items))


def test_word_model_coverage(assert_report):
    texts = "River rain, delta", "delta", ""
    documents = make_documents(
        *(dict(category="asia", text=text) for text in texts), {}
    )
    expected = [("asia", 3, 1, 4, 2, 0.5), (None, 1, 0, 0, 0, None)]
    assert_report(
        words.word_model_coverage, expected, news_docs=documents, word_vectors=VECTORS
    )


def test_unknown_words(assert_report):
    documents = make_documents(
        dict(text="Delta river rice " * 4), dict(text="delta river")
    )
    assert_report(
        words.unknown_words,
        [("delta", 5, 2)],
        news_docs=documents,
        word_vectors=VECTORS,
    )


def test_writer_profiles(assert_report):
    documents = make_documents(
        dict(link="a", author="By FORMER", category="asia"),
        dict(link="a", author=" by Ann Li, bé and ann li ", category="film"),
        dict(author="ANN LI", category="asia"),
        dict(author="By By Sandy,, AND Ann Li", category=""),
        dict(author=" , ", category="asia"),
        dict(category="asia"),
    )
    expected = [
        ("ANN LI", 3, 2, 2, 2, "asia", 1),
        ("BÉ", 1, 1, 1, 1, "film", 1),
        ("BY SANDY", 1, 1, 1, 0, None, 0),
    ]
    assert_report(store.writer_profiles, expected, news_docs=documents)


def test_classifier_suggests_rare_category_despite_higher_term_count_elsewhere(
    spark, archive_of
):
    items = [
        dict(category="chess", text="gambit"),
        *[dict(category="world", text="gambit")] * 12,
    ]
    documents = make_documents(*items, *[dict(category="world", text="news")] * 90)
    classifier = CategoryClassifier(
        Archive(spark, archive_of(news_docs=documents)).articles(), []
    )
    article_df = create_dataframe(
        spark, [(1, ["gambit"])], "id int, article array<string>"
    )
    assert classifier.suggest(article_df, ["id"]).collect() == [(1, "chess")]


def test_classifier_does_not_shuffle_every_article_category_pair(
    spark, any_limits, plans
):
    labelled = [(f"c{i:02}", [f"shared own{i}"]) for i in range(30)] + [
        ("world", ["news"])
    ] * 60
    labelled = create_dataframe(
        spark, labelled, "category string, article array<string>"
    )
    cases = {
        "shared": "c00",
        "shared own7": "c07",
        "own2 own9 shared own9": "c09",
        "x": "world",
    }
    texts = list(zip([None, *range(39)], [*cases] * 10))
    articles_df = create_dataframe(
        spark, [(i, [t]) for i, t in texts], "id int, article array<string>"
    )
    suggestions_df = CategoryClassifier(labelled, []).suggest(
        articles_df.repartition(2), ["id"]
    )
    assert_same_rows(
        suggestions_df, [dict(id=i, suggested=cases[text]) for i, text in texts]
    )
    assert (
        0
        < sum(get_node_row_counts(plans[-1], "Exchange", "shuffleRecordsWritten"))
        <= 5 * len(texts)
    )
