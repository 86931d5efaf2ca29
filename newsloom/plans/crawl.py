"""Queries on fetched pages: extraction, crawl sinks and coverage reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsloom import schemas
from newsloom.functions.markup import Selector
from newsloom.functions.urls import url_host
from newsloom.jobs import crawl as jobs
from newsloom.operators import link_graph, messages, pages
from newsloom.plans.archive import SITE, Archive
from newsloom.session import repartition_small_scan
from newsloom.sources.topics import FolderTopic

# Selectors for the title, navigation links and paragraphs of a plain HTML site.
OTHER_SITE_FIELDS = {
    "title": Selector("title", "text", first=True),
    "links": Selector("nav > ul > li > a", "@href"),
    "article": Selector("p", "runs"),
}


def page_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the article fields from the latest successful fetch of each URL."""
    fetches = Archive(spark, data_dir).read("crawl_pages")
    latest = pages.extract_selected_fetches(
        fetches, pages.get_latest_fetches(fetches), pages.ITEM_SELECTORS
    )
    return pages.add_link_and_category(latest).select(*schemas.ITEM_FIELDS)


def other_site_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract items from another site's pages using site-specific selectors."""
    items = pages.extract_items(
        repartition_small_scan(Archive(spark, data_dir).read("pages")),
        OTHER_SITE_FIELDS,
    )
    host = url_host("link").alias("host")
    return items.select("page_id", "link", "category", host, *OTHER_SITE_FIELDS)


def fetch_log_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise fetch outcomes by host and day to show when requests were rejected or failed."""
    return pages.summarise_fetch_health(Archive(spark, data_dir).read("crawl_pages"))


def refetched_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """List URLs fetched more than once and whether their content changed, to plan recrawls."""
    return pages.detect_page_changes(Archive(spark, data_dir).read("crawl_pages"))


def month_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the month pages linked from the start pages and whether the crawl may follow each."""
    return Archive(spark, data_dir).crawl().month_links()


def headline_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the article links on the crawled month pages and whether each was fetched."""
    return Archive(spark, data_dir).crawl().headline_links()


def dropped_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """List crawled articles dropped because of a missing headline, byline or date."""
    return Archive(spark, data_dir).crawl().dropped_articles()


def crawl_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the fetched, extracted and complete article listings for each month page."""
    return Archive(spark, data_dir).crawl().month_yield()


def link_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the target hosts of article links, both inside and outside the allowed domain."""
    return Archive(spark, data_dir).crawl().link_hosts()


def crawl_frontier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the frontier for the next run: candidate URLs without a successful fetch."""
    archive = Archive(spark, data_dir)
    frontier = archive.output("frontier", schemas.FRONTIER_SCHEMA)
    frontier.replace(archive.crawl().frontier())
    return frontier.read(spark)


def robots_allowed_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check candidate URLs against robots.txt and write the allowed ones still to be fetched."""
    archive = Archive(spark, data_dir)
    next_run = archive.output("next-run", schemas.URL_TO_FETCH_SCHEMA)
    return jobs.plan_polite_fetches(
        archive.crawl(), archive.read("robots_files"), next_run
    )


def link_depths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each page's link depth from the start pages to find what the two-hop crawl misses."""
    archive = Archive(spark, data_dir)
    fetches = archive.read("crawl_pages")
    start_urls = archive.read("start_urls")
    return link_graph.link_depths(fetches, start_urls, SITE.allowed_domain)


def crawl_to_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish one message per listed article and return the records with their decoded fields."""
    archive = Archive(spark, data_dir)
    topic = FolderTopic(archive.output_path("topic"))
    jobs.publish_crawl(archive.crawl(), topic)
    decoded = messages.decode(topic.read(spark))
    return decoded.select("topic", "msg_key", "msg_value", *messages.DECODED_FIELDS)


def crawl_to_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one document per complete listed article and return the stored documents."""
    archive = Archive(spark, data_dir)
    store = archive.output("store", schemas.DOCUMENT_SCHEMA)
    jobs.store_crawl(archive.crawl(), store, archive.dropped)
    return store.read(spark)


def crawl_to_both_sinks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one crawl to the store and topic, and count input, stored and sent items per link."""
    archive = Archive(spark, data_dir)
    store = archive.output("store", schemas.DOCUMENT_SCHEMA)
    topic = FolderTopic(archive.output_path("topic"))
    stage_order = {"publish": 300, "store": 1, "pass": 200}
    stage_settings = jobs.StageSettings(stage_order, store, archive.dropped, topic)
    items = jobs.run_crawl(archive.crawl(), stage_settings)

    tagged_links = (
        items.select("link", F.lit("n_items").alias("place"))
        .union(store.read(spark).select("link", F.lit("n_stored")))
        .union(
            topic.read(spark).select(
                F.get_json_object("msg_value", "$.link"), F.lit("n_sent")
            )
        )
    )
    metrics = ("n_items", "n_stored", "n_sent")
    count_exprs = [
        F.count_if(F.col("place") == metric).alias(metric) for metric in metrics
    ]
    return tagged_links.groupBy("link").agg(*count_exprs)


def append_new_crawl_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append crawled articles not yet stored to a copy of the store and return the new rows."""
    archive = Archive(spark, data_dir)
    store = archive.output("store", schemas.DOCUMENT_SCHEMA)
    store.append(archive.read("news_docs"))
    jobs.store_new_articles(archive.crawl(), store, archive.dropped, batch="crawled")
    return store.read_batch(spark, "crawled")
