"""Test the crawl queries against a sequential reference crawler."""

import json
import re
from collections import Counter, defaultdict
from functools import cache
from hashlib import sha256

import pytest

from newsloom.plans import crawl, streams
from tests.support import brute_force as slow
from tests.support.frames import (
    assert_same_rows,
    select_columns,
    collect_rows,
    read_table_rows,
)

get_reference_crawl = cache(slow.ReferenceCrawl)


@pytest.fixture
def walk(data_dir):
    return get_reference_crawl(data_dir)


def assert_messages_match_items(rows):
    for row in rows:
        fields = {name.removesuffix("_text"): row[name] for name in slow.ITEM_FIELDS}
        non_null_fields = {
            name: value for name, value in fields.items() if value is not None
        }
        assert json.loads(row["msg_value"]) == {**non_null_fields, "spider": "gazette"}
        assert row["spider"] == "gazette"


def expected_headline_rows(reference_crawl):
    return [
        dict(
            month_url=month_url,
            link_no=link_no,
            article_url=url,
            fetched=url in reference_crawl.pages,
        )
        for month_url, urls in reference_crawl.listings.items()
        for link_no, url in enumerate(urls)
    ]


def test_page_items(spark, data_dir, walk):
    assert_same_rows(crawl.page_items(spark, data_dir), list(walk.page_items.values()))


def test_other_site_items(spark, data_dir):
    expected = []
    for row in read_table_rows(data_dir, "pages"):
        url = row["url"]
        page = slow.ParsedPage(row["html"] or "")
        url_fields = dict(
            link=url, category=slow.extract_category(url), host=slow.extract_host(url)
        )
        html_fields = dict(title=page.title(), links=page.hrefs(["li", "ul", "nav"]))
        expected.append(
            dict(
                page_id=row["page_id"],
                **url_fields,
                **html_fields,
                article=page.paragraphs(),
            )
        )
    assert_same_rows(crawl.other_site_items(spark, data_dir), expected)


def test_month_links(spark, data_dir, walk):
    expected = [
        dict(
            start_url=start_url,
            link_no=link_no,
            month_url=url,
            allowed=slow.is_allowed(url),
        )
        for start_url, link_no, url in walk.month_links
    ]
    assert_same_rows(crawl.month_links(spark, data_dir), expected)


def test_headline_links(spark, data_dir, walk):
    assert_same_rows(
        crawl.headline_links(spark, data_dir), expected_headline_rows(walk)
    )


def test_dropped_articles(spark, data_dir, walk):
    expected = []
    for url, n in Counter(url for url in walk.listed if url in walk.pages).items():
        item = walk.page_items[url]
        if missing := [name for name in slow.REQUIRED if item[name] is None]:
            url_fields = dict(link=url, category=item["category"])
            expected.append(dict(**url_fields, missing=missing, n_listings=n))
    assert_same_rows(crawl.dropped_articles(spark, data_dir), expected)


def test_crawl_frontier(spark, data_dir, walk):
    listing_counts = Counter(("start", url) for url in walk.start_urls)
    listing_counts.update(
        ("month", url) for _, _, url in walk.month_links if slow.is_allowed(url)
    )
    listing_counts.update(
        ("article", url) for url in walk.listed if re.match("https?://.", url)
    )
    expected = []
    for (level, url), n in listing_counts.items():
        attempts = [fetch for fetch in walk.fetches if fetch["url"] == url]
        last_attempt = attempts[-1] if attempts else {}
        attempt_fields = dict(
            last_status=last_attempt.get("status"),
            last_attempt_at=last_attempt.get("fetched_at"),
        )
        if url not in walk.pages:
            counts = dict(n_listings=n, n_attempts=len(attempts))
            expected.append(dict(level=level, url=url, **counts, **attempt_fields))
    assert_same_rows(crawl.crawl_frontier(spark, data_dir), expected)


def test_crawl_yield(spark, data_dir, walk):
    expected = []
    for month_url, urls in walk.listings.items():
        items = [walk.page_items[url] for url in urls if url in walk.pages]
        expected.append(
            dict(
                month_url=month_url,
                fetched=month_url in walk.pages,
                n_listed=len(urls),
                n_distinct=len(set(urls)),
                n_fetched=len(items),
                n_items=sum(map(slow.is_article, items)),
                n_complete=sum(map(slow.is_complete, items)),
            )
        )
    assert_same_rows(crawl.crawl_yield(spark, data_dir), expected)


def test_link_hosts(spark, data_dir, walk):
    urls_by_host = defaultdict(list)
    for url in walk.listed:
        urls_by_host[slow.extract_host(url)].append(url)
    expected = [
        dict(
            host=host,
            allowed=slow.is_allowed(urls[0]),
            n_links=len(urls),
            n_urls=len(set(urls)),
            n_fetched=sum(url in walk.pages for url in urls),
        )
        for host, urls in urls_by_host.items()
    ]
    assert_same_rows(crawl.link_hosts(spark, data_dir), expected)


def test_link_depths(spark, data_dir, walk):
    unvisited = set(filter(slow.is_allowed, walk.pages))
    frontier, depth, expected = (
        dict.fromkeys(unvisited.intersection(walk.start_urls)),
        0,
        [],
    )
    while frontier:
        expected += [
            dict(url=url, depth=depth, parent_url=parent)
            for url, parent in frontier.items()
        ]
        unvisited -= frontier.keys()
        sources, frontier, depth = sorted(frontier), {}, depth + 1
        for source in sources:
            for href in walk.pages[source].hrefs():
                target = (
                    "/".join(source.split("/")[:3]) + href if href[:1] == "/" else href
                )
                if target in unvisited:
                    frontier.setdefault(target, source)
    assert depth > 5
    assert_same_rows(crawl.link_depths(spark, data_dir), expected)


def test_crawl_to_messages(spark, data_dir, walk):
    rows = collect_rows(crawl.crawl_to_messages(spark, data_dir))
    assert_same_rows(select_columns(rows, *slow.ITEM_FIELDS), walk.items)
    assert_messages_match_items(rows)
    assert {(row["topic"], row["msg_key"]) for row in rows} == {("news", None)}


def test_crawl_to_store(spark, data_dir, walk):
    rows = collect_rows(crawl.crawl_to_store(spark, data_dir))
    assert_same_rows(
        select_columns(rows, *slow.ITEM_FIELDS),
        list(filter(slow.is_complete, walk.items)),
    )
    assert len({row["doc_id"] for row in rows} - {None}) == len(rows)


def test_crawl_to_both_sinks(spark, data_dir, walk):
    expected = []
    for link, n in Counter(item["link"] for item in walk.items).items():
        n_complete = n * slow.is_complete(walk.page_items[link])
        expected.append(
            dict(link=link, n_items=n, n_stored=n_complete, n_sent=n_complete)
        )
    assert_same_rows(crawl.crawl_to_both_sinks(spark, data_dir), expected)


def test_append_new_crawl_items(spark, data_dir, walk):
    existing_links = {row["link"] for row in read_table_rows(data_dir, "news_docs")}
    new_links = {
        item["link"] for item in walk.items if slow.is_complete(item)
    } - existing_links
    expected = [
        {"doc_id": sha256(url.encode()).hexdigest(), **walk.page_items[url]}
        for url in new_links
    ]
    assert_same_rows(crawl.append_new_crawl_items(spark, data_dir), expected)


def test_stream_pages_to_messages(spark, data_dir, walk):
    items = [
        {
            "fetch_id": fetch["fetch_id"],
            **slow.extract_item(fetch["url"], slow.ParsedPage(fetch["html"])),
        }
        for fetch in walk.good
    ]
    rows = collect_rows(streams.stream_pages_to_messages(spark, data_dir))
    articles = list(filter(slow.is_article, items))
    assert_same_rows(select_columns(rows, "fetch_id", *slow.ITEM_FIELDS), articles)
    assert_messages_match_items(rows)


def test_headline_links_without_broadcast(spark, odd_dir, little_fits):
    assert_same_rows(
        crawl.headline_links(spark, odd_dir),
        expected_headline_rows(get_reference_crawl(odd_dir)),
    )
