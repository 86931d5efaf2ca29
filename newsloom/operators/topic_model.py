"""Topic model pipeline: tokenisation, L2-normalised hashed TF-IDF and k-means."""

from collections.abc import Sequence
from dataclasses import dataclass, field, replace

import numpy as np
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsloom.functions.expressions import nested_literal, unpack
from newsloom.functions.vectors import (
    Centres,
    elementwise_product,
    nearest_centre_per_row,
    l2_normalise,
)
from newsloom.operators import kmeans, lloyd
from newsloom.operators.hashing import Hashing, fit_idf, weigh
from newsloom.operators.kmeans import KMeansSettings
from newsloom.session import materialise

# The centres are sent to every task, so cap the number of coordinates in a model (64 MB).
MAX_CENTRE_COORDINATES = 2**23


@dataclass(frozen=True)
class TopicModel:
    """A fitted model that assigns articles to topics. `model_id` is set once it has been saved."""

    hashing: Hashing
    idf: list[float]
    centres: Centres
    model_id: int | None = field(default=None, compare=False)

    def features(self, articles: DataFrame) -> DataFrame:
        """Add the vectors `counts`, `weighted` and `features`, using the model's IDF."""
        return weigh(self.hashing.count(articles), self.idf)

    def score(self, articles: DataFrame) -> DataFrame:
        """Add the features, `prediction` and squared `distance` to a batch or streaming input."""
        return kmeans.assign(self.features(articles), self.centres)

    def explain(self, articles: DataFrame) -> DataFrame:
        """Score articles, with `features` and the predicted `centre` as arrays for comparison."""
        centre = nested_literal(self.centres, "array<array<double>>")[
            F.col("prediction")
        ]
        array_cols = {"features": vector_to_array("features"), "centre": centre}
        return self.score(articles).withColumns(array_cols)


@dataclass(frozen=True)
class TrainingSet:
    """A corpus that has been tokenised and hashed once, with the IDF fitted on it."""

    hashing: Hashing
    n_docs: int
    idf: list[float]
    points: DataFrame

    @classmethod
    def of(cls, articles: DataFrame, hashing: Hashing, n_docs: int) -> "TrainingSet":
        """Vectorise `n_docs` articles with unique `doc_id`s, keeping all columns but `article`."""
        term_counts = hashing.count(articles).drop("article")
        term_counts = materialise(
            kmeans.repartition_deterministically(term_counts, n_docs, "doc_id")
        )
        idf = fit_idf(term_counts, hashing.n_buckets, n_docs)
        return cls(hashing, n_docs, idf, weigh(term_counts, idf))

    def fit(self, settings: KMeansSettings) -> TopicModel | None:
        """Fit a model, or return `None` if the corpus is empty."""
        return self.fit_each([settings])[0] if self.n_docs else None

    def fit_each(self, candidates: Sequence[KMeansSettings]) -> list[TopicModel]:
        """Fit one model per candidate configuration. The corpus must not be empty."""
        if (
            sum(settings.k for settings in candidates) * self.hashing.n_buckets
            > MAX_CENTRE_COORDINATES
        ):
            raise ValueError(
                f"clusters times buckets may be at most {MAX_CENTRE_COORDINATES}"
            )
        fitted_centres = kmeans.fit_each(self.points, candidates)
        return [
            TopicModel(self.hashing, self.idf, centres) for centres in fitted_centres
        ]


@dataclass(frozen=True)
class Refinement:
    """A model after additional k-means iterations, with its cluster totals and iteration count."""

    model: TopicModel
    totals: lloyd.ClusterTotals
    n_iterations: int


def refine(
    model: TopicModel, articles: DataFrame, settings: KMeansSettings
) -> Refinement:
    """Warm-start k-means from the model's centres, so cluster ids remain stable."""
    features = vector_to_array("features").alias("features")
    points = materialise(
        model.features(articles).select(F.lit("").alias("model"), features)
    )
    centres, n_iterations = lloyd.run_lloyd_iterations(
        points,
        {"": np.array(model.centres)},
        settings.max_iterations,
        settings.tolerance,
    )
    refined = replace(model, centres=centres[""].tolist(), model_id=None)
    return Refinement(
        refined, lloyd.compute_cluster_totals(points, centres)[""], n_iterations
    )


def add_features_per_row(term_counts: DataFrame) -> DataFrame:
    """Add `features` as an array, using the model IDF in each row's `idf` column."""
    return term_counts.withColumn(
        "features", l2_normalise(elementwise_product(vector_to_array("counts"), "idf"))
    )


def assign_clusters_per_row(points: DataFrame) -> DataFrame:
    """Add `prediction` and `distance`, using the model centres in each row's `centres` column."""
    return points.select("*", unpack(nearest_centre_per_row("features", "centres")))
