"""Cluster size, cost and silhouette, computed in two passes without pairwise distances."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from newsloom.functions.expressions import bind, nested_literal
from newsloom.functions.vectors import Centres, nearest_centre, vector_distances
from newsloom.operators.kmeans import KMeansSettings
from newsloom.operators.topic_model import TrainingSet
from newsloom.session import create_dataframe

CLUSTER_COUNT_METRICS = (
    "k int, n_docs bigint, centres array<array<double>>, cost double, silhouette double, "
    "chosen boolean"
)


@dataclass(frozen=True)
class _Cluster:
    """Statistics for one cluster. `variance` is its points' mean squared distance to `mean`."""

    centre: Sequence[float]
    n_docs: int
    mean: Sequence[float]
    variance: float

    @classmethod
    def of(cls, centre: Sequence[float], summary: Row | None) -> "_Cluster":
        if summary is None:
            return cls(centre, 0, centre, 0.0)
        n_docs, mean, sample_variance = summary
        variance = float(sample_variance.toArray().sum()) * (n_docs - 1) / n_docs
        return cls(centre, n_docs, mean.toArray().tolist(), variance)


def evaluate(points: DataFrame, clusterings: Sequence[Centres]) -> DataFrame:
    """Return `(clustering_no, cluster_no, n_docs, cost, silhouette)` per cluster, even if empty.

    `points` is read twice, so it should be materialised. The silhouette is exact for squared
    Euclidean distances: a point's mean distance to a cluster's points is its distance to their
    mean plus their variance. The silhouette of an empty cluster is null.
    """
    scores = F.array(*map(_score_point, _describe_clusters(points, clusterings)))
    scored = points.select(F.posexplode(scores).alias("clustering_no", "rating"))
    all_clusters = create_dataframe(
        points.sparkSession,
        [(i, j) for i, centres in enumerate(clusterings) for j in range(len(centres))],
        "clustering_no int, prediction int",
    )
    return (
        scored.select("clustering_no", "rating.*")
        .unionByName(all_clusters, allowMissingColumns=True)
        .groupBy("clustering_no", F.col("prediction").alias("cluster_no"))
        .agg(
            F.count("distance").alias("n_docs"),
            F.coalesce(F.sum("distance"), F.lit(0.0)).alias("cost"),
            F.avg("silhouette").alias("silhouette"),
        )
    )


def compare_cluster_counts(
    training: TrainingSet, cluster_counts: Sequence[int], settings: KMeansSettings
) -> DataFrame:
    """Fit one model per `k` and mark as `chosen` the lowest `k` with the best mean silhouette."""
    spark = training.points.sparkSession
    n_docs = training.n_docs
    ks = sorted(set(cluster_counts))
    if not n_docs:
        return create_dataframe(spark, [], CLUSTER_COUNT_METRICS)

    centres = [
        model.centres
        for model in training.fit_each([replace(settings, k=k) for k in ks])
    ]
    mean_silhouette = F.sum(F.col("silhouette") * F.col("n_docs")) / n_docs
    per_model = evaluate(training.points, centres).groupBy("clustering_no")
    scores = sorted(
        per_model.agg(F.sum("cost"), mean_silhouette.alias("silhouette")).collect()
    )
    best_index = max(scores, key=lambda row: row.silhouette).clustering_no
    rows = [
        (ks[i], n_docs, centres[i], *metrics, i == best_index) for i, *metrics in scores
    ]
    return create_dataframe(spark, rows, CLUSTER_COUNT_METRICS)


def _describe_clusters(
    points: DataFrame, clusterings: Sequence[Centres]
) -> list[list[_Cluster]]:
    labels = [
        nearest_centre("features", centres)["prediction"] for centres in clusterings
    ]
    members = points.select("features", F.posexplode(F.array(*labels)).alias("i", "j"))
    moments = Summarizer.metrics("count", "mean", "variance").summary(F.col("features"))
    stats = {
        (i, j): summary
        for i, j, summary in members.groupBy("i", "j").agg(moments).collect()
    }
    return [
        [_Cluster.of(centre, stats.get((i, j))) for j, centre in enumerate(centres)]
        for i, centres in enumerate(clusterings)
    ]


def _score_point(clusters: Sequence[_Cluster]) -> Column:
    """Return a `(prediction, distance, silhouette)` struct for each point.

    The silhouette is 0 for a point in a singleton cluster or in the only non-empty cluster.
    """
    sizes = nested_literal([cluster.n_docs for cluster in clusters], "array<bigint>")
    variances = nested_literal(
        [cluster.variance for cluster in clusters], "array<double>"
    )
    distances = vector_distances("features", [cluster.mean for cluster in clusters])
    assigned = nearest_centre("features", [cluster.centre for cluster in clusters])

    def add_silhouette(nearest: Column, mean_distances: Column) -> Column:
        label = nearest["prediction"]
        intra = F.try_divide(mean_distances[label] * sizes[label], sizes[label] - 1)
        inter = F.array_min(
            F.filter(mean_distances, lambda _, i: (i != label) & (sizes[i] > 0))
        )
        silhouette = F.try_divide(inter - intra, F.greatest(intra, inter))
        return nearest.withField("silhouette", F.coalesce(silhouette, F.lit(0.0)))

    mean_distances = F.zip_with(
        distances, variances, lambda dist, variance: dist + variance
    )
    inputs = F.struct(assigned.alias("nearest"), mean_distances.alias("mean_distances"))
    return bind(
        inputs, lambda point: add_silhouette(point["nearest"], point["mean_distances"])
    )
