"""Crawl traversal as joins over the fetch log, from start pages to month pages to articles."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsloom.functions.expressions import matching_condition_names
from newsloom.functions.markup import Selector, may_match
from newsloom.functions.urls import in_domain, url_host
from newsloom.operators import pages
from newsloom.operators.items import is_complete
from newsloom.operators.joins import Lookup, lookup_join, repeat_rows
from newsloom.operators.ranking import get_latest_per_key
from newsloom.session import materialise

# Selectors for month links on an archive's index pages, and for article links on month pages.
MONTH_LINKS = Selector("div[class=articlesMonth] > ul > li > a", "@href")
HEADLINE_LINKS = Selector("ul[id=headlines] > li > a", "@href")


@dataclass(frozen=True)
class CrawlSettings:
    """Site-specific crawl configuration.

    `base_url` is prepended to every month link. Month pages outside `allowed_domain` are not
    followed; article links are used as is. Messages are tagged with `crawler_name`.
    """

    base_url: str
    allowed_domain: str
    crawler_name: str
    month_links: Selector = MONTH_LINKS
    headline_links: Selector = HEADLINE_LINKS
    item_fields: Mapping[str, Selector] = field(
        default_factory=pages.ITEM_SELECTORS.copy
    )


@dataclass
class Crawl:
    """A traversal of the pages in the fetch log from `start_urls`, with reports on the result.

    Listings are aggregated per article before the join with the pages, so an article listed on
    every month page is joined and parsed only once.
    """

    fetches: DataFrame
    start_urls: DataFrame
    settings: CrawlSettings

    @cached_property
    def _outline(self) -> DataFrame:
        """Every page's `url` and `fetch_id` with its month and headline links.

        The HTML of pages that cannot contain such links is blanked before parsing.
        """
        selectors = {
            "months": self.settings.month_links,
            "headlines": self.settings.headline_links,
        }
        html = F.col("html")
        html_to_parse = F.when(~may_match(html, selectors.values()), "").otherwise(html)
        successful = self.fetches.filter(pages.is_successful_fetch())
        html_df = successful.select(
            "url", *pages.FETCH_ORDER, html_to_parse.alias("html")
        )
        return materialise(
            get_latest_per_key(
                pages.extract(html_df, selectors), ["url"], pages.FETCH_ORDER
            )
        )

    def month_links(self) -> DataFrame:
        """Return `(start_url, link_no, month_url, allowed)` for each month link on a start page."""
        index_pages = self._outline.filter(F.array_size("months") > 0)
        start_pages = index_pages.join(self.start_urls.select("url").distinct(), "url")
        links = start_pages.select(
            "url", F.posexplode("months").alias("link_no", "href")
        )
        month_url = F.concat(F.lit(self.settings.base_url), "href")
        return links.select(
            F.col("url").alias("start_url"),
            "link_no",
            month_url.alias("month_url"),
            in_domain(url_host(month_url), self.settings.allowed_domain).alias(
                "allowed"
            ),
        )

    def headline_links(self) -> DataFrame:
        """Return `(month_url, link_no, article_url, fetched)` per link on a visited month page."""
        joined = Lookup.stored(self._page_urls(), "url").join(self._listings(), "left")
        return joined.select(
            "month_url",
            "link_no",
            F.col("url").alias("article_url"),
            F.col("fetched").isNotNull().alias("fetched"),
        )

    def distinct_items(self) -> DataFrame:
        """Return one item per listed article, with its `n_listings`."""
        return pages.filter_complete_articles(self._listed_pages())

    def items(self) -> DataFrame:
        """Return one item per listing, keyed by `(link, copy_no)`. Each page is parsed once."""
        return repeat_rows(self.distinct_items(), "link", "n_listings")

    def dropped_articles(self) -> DataFrame:
        """Return the listed pages that yield no item, with their missing required fields."""
        missing = matching_condition_names(
            {name: F.col(name).isNull() for name in pages.REQUIRED_FIELDS}
        )
        listed = self._listed_pages(pages.REQUIRED_FIELDS)
        report = listed.select(
            "link", "category", missing.alias("missing"), "n_listings"
        )
        return report.filter(F.array_size("missing") > 0)

    def wanted(self) -> DataFrame:
        """Return `(level, url, n_listings, fetched)` for all start, month and article URLs."""
        articles = self._listings().filter(F.col("url").rlike(r"(?s)\Ahttps?://."))
        return (
            self.start_urls.select(F.lit("start").alias("level"), "url")
            .union(self._allowed_months().select(F.lit("month"), "url"))
            .union(articles.select(F.lit("article"), "url"))
            .groupBy("level", "url")
            .agg(F.count("*").alias("n_listings"))
            .join(self._page_urls(), "url", "left")
            .select(
                "level", "url", "n_listings", F.isnotnull("fetched").alias("fetched")
            )
        )

    def frontier(self) -> DataFrame:
        """Return the crawl's URLs with no successful fetch, by level, with their attempts."""
        attempts = self.fetches.select("url", "status", *pages.FETCH_ORDER).distinct()
        latest = get_latest_per_key(
            attempts, ["url"], pages.FETCH_ORDER, F.count("*").alias("n_attempts")
        )
        pending_urls = (
            self.wanted().filter(~F.col("fetched")).join(latest, "url", "left")
        )
        return pending_urls.select(
            "level",
            "url",
            "n_listings",
            F.coalesce("n_attempts", F.lit(0)).alias("n_attempts"),
            F.col("status").alias("last_status"),
            F.col("fetched_at").alias("last_attempt_at"),
        )

    def month_yield(self) -> DataFrame:
        """Count the listed articles, fetched pages, items and complete items per month page."""
        not_null_checks = [F.col(name).isNotNull() for name in pages.REQUIRED_FIELDS]
        outcomes = self._listed_pages().select(
            F.col("link").alias("url"),
            F.least(*not_null_checks).alias("is_item"),
            is_complete().alias("is_complete"),
        )
        months = self._month_pages().withColumns(
            {
                "fetched": F.col("headlines").isNotNull(),
                "n_distinct": F.coalesce(
                    F.array_size(F.array_distinct("headlines")), F.lit(0)
                ),
            }
        )
        listings = months.withColumn("url", F.explode_outer("headlines")).drop(
            "headlines"
        )
        return (
            lookup_join(listings, outcomes, "url", "left")
            .groupBy("month_url", "fetched")
            .agg(
                F.count("url").alias("n_listed"),
                F.max("n_distinct").cast("bigint").alias("n_distinct"),
                F.count("is_item").alias("n_fetched"),
                F.count_if("is_item").alias("n_items"),
                F.count_if("is_complete").alias("n_complete"),
            )
        )

    def link_hosts(self) -> DataFrame:
        """Count links, URLs and fetched links per article host, and flag the allowed hosts."""
        listed = self._listing_counts().join(self._page_urls(), "url", "left")
        hosts = listed.groupBy(url_host("url").alias("host")).agg(
            F.sum("n_listings").alias("n_links"),
            F.count("*").alias("n_urls"),
            F.sum(F.when(F.col("fetched"), F.col("n_listings")).otherwise(0)).alias(
                "n_fetched"
            ),
        )
        allowed = in_domain(F.col("host"), self.settings.allowed_domain).alias(
            "allowed"
        )
        return hosts.select("host", allowed, "n_links", "n_urls", "n_fetched")

    def _page_urls(self) -> DataFrame:
        return self._outline.select("url", F.lit(True).alias("fetched"))

    def _allowed_months(self) -> DataFrame:
        return (
            self.month_links().filter("allowed").select(F.col("month_url").alias("url"))
        )

    def _month_pages(self) -> DataFrame:
        """Return each distinct allowed month URL with its `headlines`, null if not fetched."""
        months = self._allowed_months().distinct()
        joined = months.join(self._outline.select("url", "headlines"), "url", "left")
        return joined.withColumnRenamed("url", "month_url")

    def _listings(self) -> DataFrame:
        listing_pages = self._month_pages().filter(F.array_size("headlines") > 0)
        return listing_pages.select(
            "month_url", F.posexplode("headlines").alias("link_no", "url")
        )

    def _listing_counts(self) -> DataFrame:
        return self._listings().groupBy("url").agg(F.count("*").alias("n_listings"))

    def _listed_pages(self, field_names: Sequence[str] = ()) -> DataFrame:
        """Extract all item fields, or just `field_names`, per listed page, with `n_listings`."""
        fields = self.settings.item_fields
        listed = self._outline.join(self._listing_counts(), "url").select(
            "fetch_id", "n_listings"
        )
        selectors = {name: fields[name] for name in field_names or fields}
        return pages.add_link_and_category(
            pages.extract_selected_fetches(self.fetches, listed, selectors)
        )
