"""Extraction of pages from the fetch log, and of news items from pages."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsloom.functions.dates import utc_day
from newsloom.functions.markup import Selector, select_fields
from newsloom.functions.urls import url_category, url_host
from newsloom.operators.joins import Lookup, sieve
from newsloom.operators.ranking import get_latest_per_key, get_top_k_per_key
from newsloom.session import (
    materialise,
    materialise_with_metrics,
    parallelise_without_shuffle,
)

# Selectors for an article's headline, byline, date and paragraphs.
ITEM_SELECTORS = {
    "title": Selector("meta[name=hdl]", "@content", first=True),
    "author": Selector("meta[name=byl]", "@content", first=True),
    "date_text": Selector("meta[name=dat]", "@content", first=True),
    "article": Selector("p", "runs"),
}
# A page missing any of these fields is not an article. Empty values count as present.
REQUIRED_FIELDS = ("title", "author", "date_text")
FETCH_ORDER = ("fetched_at", "fetch_id")


def is_successful_fetch() -> Column:
    """Return a predicate for fetch attempts with status 200 and a non-null body."""
    return F.col("status").eqNullSafe(200) & F.col("html").isNotNull()


def get_latest_fetches(fetches: DataFrame) -> DataFrame:
    """Return the `fetch_id` of the latest successful fetch for each URL."""
    successful = fetches.filter(is_successful_fetch()).select("url", *FETCH_ORDER)
    return get_latest_per_key(successful, ["url"], FETCH_ORDER).select("fetch_id")


def extract_selected_fetches(
    fetches: DataFrame, selected: DataFrame, selectors: Mapping[str, Selector]
) -> DataFrame:
    """Extract `url` and the selector fields once per `fetch_id`, and join them to `selected`.

    Pages are Bloom-filtered and parsed map-side, so only the extracted fields are shuffled.
    """
    selected, n_selected = materialise_with_metrics(selected, F.count("*"))
    scan = parallelise_without_shuffle(
        fetches.select("fetch_id", "url", "html"), "fetch_id"
    )
    parsed = extract(sieve(scan, selected, "fetch_id", n_selected), selectors)
    deduplicated = parsed.dropDuplicates(["fetch_id"])
    return deduplicated.join(selected.hint("merge"), "fetch_id").drop("fetch_id")


def extract(pages: DataFrame, selectors: Mapping[str, Selector]) -> DataFrame:
    """Replace the `html` column with one column per selector."""
    parsed = pages.withColumn("html", select_fields(F.col("html"), selectors))
    return parsed.select("*", "html.*").drop("html")


def extract_items(
    pages: DataFrame, selectors: Mapping[str, Selector] = ITEM_SELECTORS
) -> DataFrame:
    """Extract one item per page: its URL as `link`, the URL's `category` and the selector fields."""
    return extract(add_link_and_category(pages), selectors)


def add_link_and_category(pages: DataFrame) -> DataFrame:
    """Add the `category` parsed from `url`, and rename `url` to `link`."""
    return pages.withColumn("category", url_category("url")).withColumnRenamed(
        "url", "link"
    )


def filter_complete_articles(items: DataFrame) -> DataFrame:
    """Drop items that are missing a headline, byline or date."""
    return items.dropna(subset=REQUIRED_FIELDS)


def summarise_fetch_health(fetches: DataFrame) -> DataFrame:
    """Count fetch attempts, distinct URLs and outcomes per host and UTC day.

    Repeated log entries are deduplicated, and each attempt has exactly one outcome.
    """
    status = F.col("status")
    outcome = (
        F.when(is_successful_fetch(), "n_good")
        .when(status.isNull(), "n_unanswered")
        .when(status.between(400, 499), "n_client_errors")
        .when(status.between(500, 599), "n_server_errors")
        .otherwise("n_other")
    )
    day = utc_day("fetched_at").alias("fetch_day")
    attempts = fetches.select(
        "fetch_id", "url", day, outcome.alias("outcome")
    ).distinct()
    outcomes = (
        "n_good",
        "n_unanswered",
        "n_client_errors",
        "n_server_errors",
        "n_other",
    )
    return attempts.groupBy(url_host("url").alias("host"), "fetch_day").agg(
        F.count("*").alias("n_attempts"),
        F.count_distinct("url").alias("n_urls"),
        *[F.count_if(F.col("outcome") == name).alias(name) for name in outcomes],
    )


def detect_page_changes(fetches: DataFrame) -> DataFrame:
    """Return version counts and timestamps for each URL with multiple successful fetches.

    `changed_at` is the time of the first fetch after the most recent content change, or null if
    there is only one version. Only page digests are shuffled, not the HTML.
    """
    digest = F.unhex(F.sha2("html", 256)).alias("digest")
    sort_key = F.struct(*FETCH_ORDER)
    successful = fetches.filter(is_successful_fetch()).select(
        "url", digest, *FETCH_ORDER
    )
    successful = materialise(successful.distinct())
    versions = successful.groupBy("url", "digest").agg(
        F.max(sort_key).alias("last_seen")
    )
    previous = get_top_k_per_key(versions, ["url"], [F.desc("last_seen")], 2).filter(
        F.col("place") == 2
    )
    joined = Lookup.computed(previous.select("url", "last_seen"), "url").join(
        successful, "left"
    )
    url_stats = joined.groupBy("url").agg(
        F.count("*").alias("n_fetches"),
        F.count_distinct("digest").alias("n_versions"),
        F.min("fetched_at").alias("first_fetched_at"),
        F.max("fetched_at").alias("last_fetched_at"),
        F.min(F.when(sort_key > F.col("last_seen"), F.col("fetched_at"))).alias(
            "changed_at"
        ),
    )
    return url_stats.filter(F.col("n_fetches") > 1)
