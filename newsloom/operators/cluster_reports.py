"""Reports on the contents of a topic model's clusters.

`scored` is a DataFrame of documents with their `cluster_no` and `distance`. Reports first aggregate
it to one row per cluster and group. Window functions only run over those aggregates, and broadcast
tables have one row per cluster of the model.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from newsloom.functions.dates import publication_month
from newsloom.operators import kmeans
from newsloom.operators.hashing import weigh
from newsloom.operators.ranking import asc_rounded, get_top_k_per_key
from newsloom.operators.topic_model import TopicModel
from newsloom.operators.versions import article_key
from newsloom.session import materialise

# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 5_000


def exemplars(scored: DataFrame, k: int) -> DataFrame:
    """Return the `k` documents nearest to each cluster's centre, deduplicated by link."""
    order = [asc_rounded("distance"), "doc_id"]
    candidates = scored.select("cluster_no", "doc_id", "link", "title", "distance")
    deduplicated = get_top_k_per_key(
        candidates, ["cluster_no", article_key()], order, 1
    )
    top_k = get_top_k_per_key(deduplicated, ["cluster_no"], order, k)
    return top_k.select("cluster_no", "place", "doc_id", "link", "title", "distance")


def outliers(scored: DataFrame, quantile: float) -> DataFrame:
    """Return the documents at or above their cluster's approximate `quantile` of distance."""
    distances = materialise(scored.select("doc_id", "cluster_no", "link", "distance"))
    # One task merges all of a cluster's quantile sketches, so build one per core, not one per file.
    coalesced = distances.coalesce(scored.sparkSession.sparkContext.defaultParallelism)
    thresholds = coalesced.groupBy("cluster_no").agg(
        F.percentile_approx("distance", quantile, QUANTILE_ACCURACY).alias("threshold")
    )
    joined = distances.join(F.broadcast(thresholds), "cluster_no")
    return joined.filter(F.col("distance") >= F.col("threshold")).select(
        *distances.columns, "threshold"
    )


def category_distribution(scored: DataFrame) -> DataFrame:
    """Count documents per cluster and category, with their share of each total."""
    counts = materialise(
        scored.groupBy("cluster_no", "category").agg(F.count("*").alias("n_docs"))
    )
    cluster_sizes = counts.groupBy("cluster_no").agg(
        F.sum("n_docs").alias("cluster_size")
    )
    category_size = F.sum("n_docs").over(Window.partitionBy("category"))
    return counts.join(F.broadcast(cluster_sizes), "cluster_no").select(
        *counts.columns,
        (F.col("n_docs") / F.col("cluster_size")).alias("cluster_share"),
        (F.col("n_docs") / category_size).alias("category_share"),
    )


def monthly_cluster_trend(scored: DataFrame, n_clusters: int) -> DataFrame:
    """Compute each cluster's share per publication month and its month-over-month change."""
    month = F.col("month")
    grouped = scored.groupBy(
        publication_month(F.col("date_text")).alias("month"), "cluster_no"
    )
    months = (
        grouped.count()
        .groupBy(month)
        .agg(
            F.map_from_entries(F.collect_list(F.struct("cluster_no", "count"))).alias(
                "sizes"
            ),
            F.sum("count").alias("month_size"),
        )
    )
    shares = (
        months.withColumn(
            "cluster_no", F.explode(F.sequence(F.lit(0), F.lit(n_clusters - 1)))
        )
        .withColumn(
            "n_docs", F.coalesce(F.try_element_at("sizes", "cluster_no"), F.lit(0))
        )
        .withColumn("share", F.col("n_docs") / F.col("month_size"))
    )
    month_no = month.substr(1, 4).cast("int") * 12 + month.substr(6, 2).cast("int")
    window = Window.partitionBy("cluster_no").orderBy(month)
    change = F.when(
        F.lag(month_no).over(window) == month_no - 1,
        F.col("share") - F.lag("share").over(window),
    )
    return shares.select(
        month, "cluster_no", "n_docs", "share", change.alias("share_change")
    )


def cluster_transitions(
    articles: DataFrame, old: TopicModel, new: TopicModel
) -> DataFrame:
    """Count the articles that move from each cluster of the old model to each of the new one.

    An old cluster's `successor` is the new cluster that receives the largest share of its articles.
    """
    old_cluster = F.col("prediction").alias("old_cluster")
    old_assignments = old.score(articles).select("article", "counts", old_cluster)
    if new.hashing != old.hashing:
        old_assignments = new.hashing.count(old_assignments.drop("counts"))
    transitions = (
        kmeans.assign(weigh(old_assignments, new.idf), new.centres)
        .groupBy("old_cluster", F.col("prediction").alias("new_cluster"))
        .agg(F.count("*").alias("n_docs"))
    )
    window = Window.partitionBy("old_cluster")
    rank = F.row_number().over(window.orderBy(F.desc("n_docs"), "new_cluster"))
    return transitions.withColumns(
        {
            "share": F.col("n_docs") / F.sum("n_docs").over(window),
            "successor": rank == 1,
        }
    )
