"""Document store profiling for corpus selection, model sizing and monthly trend analysis."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from newsloom.functions.dates import publication_month
from newsloom.functions.expressions import explode_computed
from newsloom.operators import corpus, versions
from newsloom.operators.joins import Lookup
from newsloom.operators.ranking import desc_rounded, get_top_k_per_key
from newsloom.session import materialise, materialise_with_metrics

# 2^15 registers give a standard error of 0.6% and use at most 32 KB per sketch.
SKETCH_BITS = 15


def count_by_category_month(documents: DataFrame) -> DataFrame:
    """Count documents, distinct links and bylines, and empty articles by category and month."""
    month = publication_month(F.col("date_text")).alias("month")
    return documents.groupBy("category", month).agg(
        F.count("*").alias("n_docs"),
        F.count_distinct(F.nullif("link", F.lit(""))).alias("n_links"),
        F.count_distinct(F.nullif("author", F.lit(""))).alias("n_bylines"),
        F.count_if(F.coalesce(F.array_size("article"), F.lit(0)) == 0).alias(
            "n_without_text"
        ),
    )


def estimate_vocabulary_sizes(
    documents: DataFrame, stop_words: Iterable[str]
) -> DataFrame:
    """Estimate distinct term and link counts per category (`scope` 'category') and overall ('all').

    Only HyperLogLog sketches are shuffled. The overall row is the union of the category sketches.
    """
    # Prepend a null as a per-document marker, so documents without terms are still counted.
    exploded_terms = F.explode(
        F.array_prepend(F.array_distinct("terms"), F.lit(None).cast("string"))
    )
    is_document_marker = F.col("term").isNull()
    sketches = materialise(
        corpus.with_terms(documents, stop_words)
        .select("category", "link", exploded_terms.alias("term"))
        .withColumn("link", F.when(is_document_marker, F.col("link")))
        .groupBy("category")
        .agg(
            F.count_if(is_document_marker).alias("n_docs"),
            F.hll_sketch_agg("term", SKETCH_BITS).alias("terms"),
            F.hll_sketch_agg(F.nullif("link", F.lit("")), SKETCH_BITS).alias("links"),
        )
    )
    overall = sketches.agg(
        F.lit(None).cast("string").alias("category"),
        F.coalesce(F.sum("n_docs"), F.lit(0)).alias("n_docs"),
        F.hll_union_agg("terms").alias("terms"),
        F.hll_union_agg("links").alias("links"),
    )
    all_sketches = sketches.withColumn("scope", F.lit("category")).unionByName(
        overall.withColumn("scope", F.lit("all"))
    )
    return all_sketches.select(
        "scope",
        "category",
        "n_docs",
        F.hll_sketch_estimate("terms").alias("n_terms"),
        F.hll_sketch_estimate("links").alias("n_links"),
    )


def find_frequent_terms(
    articles: DataFrame, stop_words: Iterable[str], one_in: int = 1_000
) -> DataFrame:
    """Return the terms that account for at least `1 / one_in` of all `n_total` term occurrences.

    Counts are exact. Map-side aggregation keeps the shuffle proportional to the vocabulary size.
    """
    occurrences = corpus.with_terms(articles, stop_words).select(
        explode_computed("terms").alias("term")
    )
    per_term = occurrences.groupBy("term").agg(F.count("*").alias("n_occurrences"))
    counts, total = materialise_with_metrics(per_term, F.sum("n_occurrences"))
    n_total = F.lit(total).cast("bigint")
    return counts.filter(F.col("n_occurrences") * one_in >= n_total).withColumn(
        "n_total", n_total
    )


def find_monthly_trending_terms(
    documents: DataFrame, stop_words: Iterable[str], k: int
) -> DataFrame:
    """Return the `k` terms that most exceed their baseline frequency in each publication month.

    `n_docs` is the term's document frequency in the month, and `expected` is the count implied by
    its rate across all dated documents. The score `n_docs * ln(n_docs / expected)` weights the lift
    by volume, so a term seen once does not rank first. Only each article's latest version is used.
    """
    month, n_docs = F.col("month"), F.col("n_docs")
    latest = versions.deduplicate_articles(
        documents.select("doc_id", "link", "date_text", "article")
    )
    dated = latest.select(
        publication_month(F.col("date_text")).alias("month"), "article"
    )
    dated, n_dated = materialise_with_metrics(
        dated.filter(month.isNotNull()), F.count("*")
    )
    month_sizes = Lookup.computed(
        dated.groupBy(month).agg(F.count("*").alias("size")), "month"
    )

    exploded_terms = F.explode(F.array_distinct("terms")).alias("term")
    doc_terms = corpus.with_terms(dated, stop_words).select(month, exploded_terms)
    counts = materialise(
        doc_terms.groupBy(month, "term").agg(F.count("*").alias("n_docs"))
    )
    baseline = Lookup.computed(
        counts.groupBy("term").agg(F.sum(n_docs).alias("df")), "term", "df"
    )
    trending = (
        month_sizes.join(baseline.join(counts))
        .withColumn(
            "expected", F.col("df").cast("double") * F.col("size") / F.lit(n_dated)
        )
        .filter(n_docs > F.col("expected"))
        .withColumn("score", n_docs * F.log(n_docs / F.col("expected")))
    )
    top_terms = get_top_k_per_key(trending, [month], [desc_rounded("score"), "term"], k)
    return top_terms.select(month, "place", "term", n_docs, "expected", "score")


def compute_length_quantiles(documents: DataFrame) -> DataFrame:
    """Compute the p50, p90, p99 and maximum article word count per category.

    Percentiles are exact and computed from a histogram, so the window processes one row per
    distinct length rather than one per article.
    """
    length, count = F.col("length"), F.col("count")
    lengths = corpus.with_words(documents).withColumn("length", F.array_size("words"))
    window = Window.partitionBy("category")
    histogram = (
        lengths.groupBy("category", length)
        .count()
        .withColumns(
            {
                "up_to": F.sum(count).over(window.orderBy(length)),
                "total": F.sum(count).over(window),
            }
        )
    )

    def percentile(p: int) -> Column:
        return F.min(F.when(F.col("up_to") * 100 >= F.col("total") * p, length)).alias(
            f"p{p}"
        )

    return histogram.groupBy("category").agg(
        F.sum(count).alias("n_docs"),
        *map(percentile, (50, 90, 99)),
        F.max(length).alias("max_words"),
    )
