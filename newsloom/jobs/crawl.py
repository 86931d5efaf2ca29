"""Run crawled items through ordered pipeline stages that write to the store, the topic or both."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from datetime import UTC, datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsloom.functions.ids import timestamped_id
from newsloom.operators import messages, robots, versions
from newsloom.operators.crawl import Crawl
from newsloom.operators.items import incomplete_items, is_complete
from newsloom.session import materialise
from newsloom.sources.stores import Store
from newsloom.sources.tables import Table
from newsloom.sources.topics import Topic

# A stage takes a DataFrame of items and returns the input for the next stage.
Stage = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class StageSettings:
    """Configuration for pipeline stages and their sinks.

    `order` maps stage names to numbers, and stages run in ascending order. The built-in stages are
    `store` (requires `store` and `dropped`), `publish` (requires `topic`) and `pass`. Use `custom`
    to register additional stages.
    """

    order: Mapping[str, int]
    store: Store | None = None
    dropped: Table | None = None
    topic: Topic | None = None
    custom: Mapping[str, Stage] = field(default_factory=dict)


def store_stage(store: Store, dropped: Table) -> Stage:
    """Build a stage that stores complete items with new IDs and returns only those items.

    Incomplete items are appended to `dropped`, recording which fields are missing.
    """

    def run(items: DataFrame) -> DataFrame:
        dropped.append(incomplete_items(items))
        complete = items.filter(is_complete())
        doc_id = timestamped_id(F.lit(datetime.now(UTC)), "link", "copy_no")
        store.append(complete.withColumn("doc_id", doc_id))
        return complete

    return run


def publish_stage(topic: Topic, crawler_name: str) -> Stage:
    """Build a stage that publishes one message per item and returns its input unchanged."""

    def run(items: DataFrame) -> DataFrame:
        topic.publish(messages.encode(items, crawler_name))
        return items

    return run


def build_stages(settings: StageSettings, crawler_name: str) -> list[Stage]:
    """Return the configured stages in execution order."""
    available: dict[str, Stage] = {"pass": lambda items: items}
    if settings.store and settings.dropped:
        available["store"] = store_stage(settings.store, settings.dropped)
    if settings.topic:
        available["publish"] = publish_stage(settings.topic, crawler_name)
    available.update(settings.custom)
    if unknown := sorted(settings.order.keys() - available.keys()):
        raise ValueError(
            f"stages that are unknown or lack their sinks: {', '.join(unknown)}"
        )
    return [available[name] for name in sorted(settings.order, key=settings.order.get)]


def run_crawl(crawl: Crawl, settings: StageSettings) -> DataFrame:
    """Run the crawled items through the stages and return the original input items."""
    stages = build_stages(settings, crawl.settings.crawler_name)
    items = crawl.items()
    reduce(DataFrame.transform, stages, items)
    return items


def publish_crawl(crawl: Crawl, topic: Topic) -> None:
    """Publish one message per listing."""
    run_crawl(crawl, StageSettings({"publish": 1}, topic=topic))


def store_crawl(crawl: Crawl, store: Store, dropped: Table) -> None:
    """Append one document per complete listing to the store, without deduplicating."""
    run_crawl(crawl, StageSettings({"store": 1}, store, dropped))


def store_new_articles(
    crawl: Crawl, store: Store, dropped: Table, batch: str | None = None
) -> None:
    """Append complete articles whose link is not yet in the store, so reruns are idempotent.

    `batch` labels this run's documents so they can be read back separately.
    """
    spark = crawl.fetches.sparkSession
    items = materialise(crawl.distinct_items())
    dropped.append_new(incomplete_items(items), ["link"])
    stored = store.create(spark).read(spark)
    store.append(
        versions.find_new_documents(items.filter(is_complete()), stored), batch
    )


def plan_polite_fetches(
    crawl: Crawl, robots_files: DataFrame, frontier: Table
) -> DataFrame:
    """Check the crawl's URLs against robots.txt, returning `(level, url, host, allowed, pattern)`.

    Overwrites `frontier` with the allowed, unfetched URLs for the next run.
    """
    rules = robots.parse_host_rules(robots_files, crawl.settings.crawler_name)
    checked_urls = materialise(robots.apply_robots_rules(crawl.wanted(), rules))
    frontier.replace(checked_urls.filter(F.col("allowed") & ~F.col("fetched")))
    return checked_urls.drop("n_listings", "fetched")
