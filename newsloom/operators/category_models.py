"""Per-category topic models, all fitted in the same passes over the data.

Category sizes are skewed, from one article to a large share of the store. Every model is fitted on
all its articles with the same algorithm (see `many_fits`). Size determines only where it runs: in a
single task for categories of up to `task_points` articles, and across the cluster for larger ones.
"""

from itertools import batched

import pyarrow as pa
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsloom.functions.expressions import has_text
from newsloom.functions.text import inverse_document_frequency
from newsloom.functions.vectors import sum_arrays
from newsloom.operators import many_fits
from newsloom.operators.hashing import Hashing
from newsloom.operators.joins import Lookup
from newsloom.operators.kmeans import KMeansSettings
from newsloom.operators.topic_model import assign_clusters_per_row, add_features_per_row
from newsloom.session import create_dataframe, materialise

POINTS_PER_TASK = 20_000
# Large categories are fitted in batches, sized by this limit on total centroid coordinates.
MAX_COORDINATES_PER_WAVE = 500_000
_CENTRES_SCHEMA = "category string, centres array<array<double>>"


class CategoryCorpora:
    """Documents that have a category, each weighted by the IDF of that category."""

    def __init__(self, documents: DataFrame, hashing: Hashing):
        self._n_buckets = hashing.n_buckets
        categorised = hashing.count(documents.filter(has_text("category")))
        term_counts = materialise(categorised.select("doc_id", "category", "counts"))
        idf = F.transform(
            "df", lambda freq: inverse_document_frequency(freq, F.col("n_docs"))
        )
        self._corpora = Lookup.computed(
            term_counts.withColumn(
                "hits", F.transform(vector_to_array("counts"), F.signum)
            )
            .groupBy("category")
            .agg(
                F.count("*").alias("n_docs"),
                sum_arrays("hits", self._n_buckets).alias("df"),
            )
            .select("category", "n_docs", idf.alias("idf")),
            "category",
            uses="n_docs",
        )
        self._points = add_features_per_row(self._corpora.join(term_counts))

    def fit(
        self, settings: KMeansSettings, task_points: int = POINTS_PER_TASK
    ) -> DataFrame:
        """Fit one model per category and return `(category, n_docs, idf, centres)`."""
        dim = self._n_buckets

        def fit_in_task(group: pa.Table) -> pa.Table:
            name = group["model"][0].as_py()
            centroids = many_fits.fit(
                many_fits.make_local_pass(group), [name], dim, settings
            )[name]
            return pa.table({"category": [name], "centres": [centroids.tolist()]})

        is_large = F.col("n_docs") > task_points
        models = (
            self._points_of(~is_large)
            .groupBy("model")
            .applyInArrow(fit_in_task, _CENTRES_SCHEMA)
        )
        large_categories = (
            row.category
            for row in self._corpora.table.filter(is_large).toLocalIterator()
        )
        batch_size = max(
            1, MAX_COORDINATES_PER_WAVE // (settings.n_starts * settings.k * dim)
        )
        for batch in batched(large_categories, batch_size):
            points = materialise(self._points_of(F.col("category").isin(*batch)))
            centroids = many_fits.fit(
                many_fits.make_distributed_pass(points), batch, dim, settings
            )
            rows = [(name, centroids[name].tolist()) for name in batch]
            models = models.union(
                materialise(
                    create_dataframe(points.sparkSession, rows, _CENTRES_SCHEMA)
                )
            )
        return self._corpora.table.join(models, "category")

    def label(self, models: DataFrame) -> DataFrame:
        """Apply stored category models and return `(doc_id, category, features, prediction)`."""
        centroids = Lookup.stored(models.select("category", "centres"), "category")
        predictions = assign_clusters_per_row(centroids.join(self._points))
        return predictions.select("doc_id", "category", "features", "prediction")

    def _points_of(self, condition: Column) -> DataFrame:
        sample_key = F.xxhash64("doc_id").alias("draw")
        return self._points.filter(condition).select(
            F.col("category").alias("model"), "features", sample_key
        )
