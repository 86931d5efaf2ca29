"""Breadth-first search over all links between fetched pages."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsloom.functions.markup import Selector
from newsloom.functions.urls import in_domain, resolve_href, url_host
from newsloom.operators.pages import extract_selected_fetches, get_latest_fetches
from newsloom.session import materialise_with_metrics

LEVELS_PER_CHECKPOINT = 3


def link_depths(
    fetches: DataFrame, start_urls: DataFrame, allowed_domain: str
) -> DataFrame:
    """Return `(url, depth, parent_url)` for each page in the domain reachable from `start_urls`.

    `depth` is the shortest path length, with no upper limit, and `parent_url` is the smallest URL
    in the previous level that links to the page. Each level costs one shuffle. Visited pages are
    split off at each checkpoint, so deeper levels only shuffle the few remaining pages.
    """
    latest = get_latest_fetches(
        fetches.filter(in_domain(url_host("url"), allowed_domain))
    )
    targets = F.array_distinct(
        F.transform("hrefs", lambda href: resolve_href("url", href))
    )
    seed_arrival = F.struct(
        F.lit(0).alias("depth"), F.lit(None).cast("string").alias("parent_url")
    )
    seeds = start_urls.select("url").distinct().withColumn("arrival", seed_arrival)
    pages = (
        extract_selected_fetches(fetches, latest, {"hrefs": Selector("a", "@href")})
        .join(seeds, "url", "left")
        .select("url", targets.alias("targets"), "arrival")
    )

    is_pending = F.col("targets").isNotNull()
    visited = []
    n_frontier = None
    while n_frontier != 0:
        for _ in range(LEVELS_PER_CHECKPOINT):
            pages = _expand_frontier(pages)
        pages, n_frontier = materialise_with_metrics(
            pages, F.count(F.when(is_pending, F.col("arrival")))
        )
        visited.append(pages.filter(~is_pending).select("url", "arrival.*"))
        pages = pages.filter(is_pending)
    return reduce(DataFrame.union, visited)


def _expand_frontier(pages: DataFrame) -> DataFrame:
    """Advance the search one level by expanding pages that have both `arrival` and `targets`.

    Each becomes a candidate parent of its targets, and its `targets` are cleared. Candidates are
    aggregated before the shuffle, so a heavily linked page does not become a hot key.
    """
    arrival = F.col("arrival")
    is_page_row = F.col("target").isNull()
    candidate = F.struct(
        (arrival["depth"] + 1).alias("depth"), F.col("url").alias("parent_url")
    )
    outgoing = F.coalesce(F.when(arrival.isNotNull(), F.col("targets")), F.array())
    return (
        pages.withColumn(
            "target", F.explode(F.array_prepend(outgoing, F.lit(None).cast("string")))
        )
        .select(
            F.coalesce("target", "url").alias("url"),
            is_page_row.alias("is_page"),
            F.when(arrival.isNull(), F.col("targets")).alias("targets"),
            F.when(is_page_row, arrival).otherwise(candidate).alias("arrival"),
        )
        .groupBy("url")
        .agg(
            F.max("is_page").alias("is_page"),
            F.first("targets", ignorenulls=True).alias("targets"),
            F.min("arrival").alias("arrival"),
        )
        .filter("is_page")
        .drop("is_page")
    )
