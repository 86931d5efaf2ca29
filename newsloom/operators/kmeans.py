"""Reproducible MLlib k-means, and assignment of vectors to fitted centres."""

import math
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame
from pyspark.util import inheritable_thread_target

from newsloom.functions.expressions import unpack
from newsloom.functions.vectors import Centres, nearest_centre

DEFAULT_PARTITIONS = 8
MIN_POINTS_PER_PARTITION = 750
MAX_POINTS_PER_PARTITION = 250_000
MAX_CONCURRENT_FITS = 8


@dataclass(frozen=True)
class KMeansSettings:
    """K-means hyperparameters. The best of `n_starts` runs, seeded from `seed` upwards, is kept."""

    k: int = 10
    seed: int = 0
    max_iterations: int = 20
    tolerance: float = 1e-4
    n_starts: int = 1

    def estimator(self, run_index: int = 0) -> KMeans:
        """Build the MLlib estimator for one run.

        Uses the row solver because the block solver, the default for dense vectors, fails with
        fewer than `k` distinct vectors.
        """
        stopping_criteria = {"maxIter": self.max_iterations, "tol": self.tolerance}
        return KMeans(
            k=self.k, seed=self.seed + run_index, solver="row", **stopping_criteria
        )


def repartition_deterministically(
    df: DataFrame, n_rows: int, *key_cols: str
) -> DataFrame:
    """Repartition and sort rows based only on `key_cols` and the row count.

    MLlib seeds its sampling per partition, so a fit is reproducible only if the layout depends on
    neither the input files nor the cluster size.
    """
    n_partitions = max(
        min(n_rows // MIN_POINTS_PER_PARTITION, DEFAULT_PARTITIONS),
        n_rows // MAX_POINTS_PER_PARTITION + 1,
    )
    return df.repartition(n_partitions, *key_cols).sortWithinPartitions(*key_cols)


def fit_centres(points: DataFrame, settings: KMeansSettings) -> Centres:
    """Fit `k` centres to the `features` of a non-empty DataFrame; fewer if too few are distinct."""
    return fit_each(points, [settings])[0]


def fit_each(points: DataFrame, candidates: Sequence[KMeansSettings]) -> list[Centres]:
    """Fit all candidate settings concurrently and return the centres for each.

    `points` should be materialised but not cached: MLlib then caches the vectors as objects, which
    avoids deserialising them on every iteration.
    """
    features = points.select("features")

    @inheritable_thread_target(points.sparkSession)
    def fit_once(settings: KMeansSettings, run_index: int) -> tuple[float, Centres]:
        model = settings.estimator(run_index).fit(features)
        return model.summary.trainingCost, [
            centre.tolist() for centre in model.clusterCenters()
        ]

    with ThreadPoolExecutor(MAX_CONCURRENT_FITS) as pool:
        candidate_futures = [
            [
                pool.submit(fit_once, settings, run_index)
                for run_index in range(settings.n_starts)
            ]
            for settings in candidates
        ]
    return [
        _lowest_cost_centres([f.result() for f in futures])
        for futures in candidate_futures
    ]


def assign(points: DataFrame, centres: Centres) -> DataFrame:
    """Add the centre nearest to `features` as `prediction`, along with its squared `distance`."""
    return points.select("*", unpack(nearest_centre("features", centres)))


def _lowest_cost_centres(runs: list[tuple[float, Centres]]) -> Centres:
    """Return the lowest-cost centres. For determinism, the first run within tolerance is chosen."""
    min_cost = min(cost for cost, _ in runs)
    return next(
        centres for cost, centres in runs if math.isclose(cost, min_cost, abs_tol=1e-9)
    )
