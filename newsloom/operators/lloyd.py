"""Lloyd's k-means iterations from given initial centres, for one or many models at once.

MLlib's DataFrame API can neither warm-start from saved centres nor fit many models in one pass.
Points are rows with a `model` name and `features` as `array<double>`. Each task computes partial
sums per centre and only those are shuffled, so skew between models does not matter.
"""

from collections import defaultdict
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsloom.functions.vectors import as_matrix

# Up to this many partial sums are merged without a shuffle, halving the cost of a small iteration.
MAX_UNSHUFFLED_SUMS = 10_000


@dataclass(frozen=True)
class ClusterTotals:
    """Per-cluster point count, sum of squared distances and vector sum."""

    table: np.ndarray

    @classmethod
    def of(cls, points: np.ndarray, centres: np.ndarray) -> "ClusterTotals":
        """Compute the totals for a batch of points. Ties go to the centre with the lowest index."""
        distances = squared_distances(points, centres)
        members = distances.argmin(axis=0) == np.arange(len(centres))[:, None]
        return cls(
            members
            @ np.column_stack([np.ones(len(points)), distances.min(axis=0), points])
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of points per centre."""
        return self.table[:, 0].astype(np.int64)

    @property
    def costs(self) -> np.ndarray:
        """The sum of squared distances per centre."""
        return self.table[:, 1]

    def move(self, centres: np.ndarray, weights: np.ndarray | int = 0) -> np.ndarray:
        """Return updated centres: the mean of each cluster's points and its previous centre.

        Previous centres are weighted by `weights`. The centre of an empty cluster is unchanged.
        """
        counts = self.table[:, :1]
        weights = np.reshape(weights, (-1, 1))
        means = (weights * centres + self.table[:, 2:]) / np.maximum(
            weights + counts, 1
        )
        return np.where(counts > 0, means, centres)


def squared_distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return a centres-by-points matrix of squared distances. Equal centres give identical rows."""
    return np.array(
        [np.einsum("ij,ij->i", diffs := points - centre, diffs) for centre in centres]
    )


def max_centre_shift(old_centres: np.ndarray, new_centres: np.ndarray) -> float:
    """Return the largest Euclidean distance that any centre has moved."""
    return float(np.linalg.norm(new_centres - old_centres, axis=1).max())


def compute_cluster_totals(
    points: DataFrame, centres: Mapping[str, np.ndarray]
) -> dict[str, ClusterTotals]:
    """Compute cluster totals for the given models in one pass, skipping other models' points.

    The amount of data broadcast and collected is independent of the number of points.
    """
    centres_bc = points.sparkSession.sparkContext.broadcast(dict(centres))

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = defaultdict(float)
        for batch in filter(len, batches):
            vectors = as_matrix(batch["features"])
            models = batch["model"].to_pandas()
            for model, indices in models.groupby(models).indices.items():
                if model in centres_bc.value:
                    sums[model] += ClusterTotals.of(
                        vectors[indices], centres_bc.value[model]
                    ).table
        for model, table in sums.items():
            keys = {"model": [model] * table.size, "cell": np.arange(table.size)}
            yield pa.record_batch({**keys, "value": table.ravel()})

    partial_sums = points.select("model", "features").mapInArrow(
        sum_partition, "model string, cell bigint, value double"
    )
    tables = {model: np.zeros((len(c), c.shape[1] + 2)) for model, c in centres.items()}
    n_cells = sum(table.size for table in tables.values())
    if n_cells * points.rdd.getNumPartitions() > MAX_UNSHUFFLED_SUMS:
        partial_sums = partial_sums.groupBy("model", "cell").agg(F.sum("value"))
    for model, cell, value in partial_sums.collect():
        tables[model].flat[cell] += value
    centres_bc.unpersist()
    return {model: ClusterTotals(table) for model, table in tables.items()}


def run_lloyd_iterations(
    points: DataFrame,
    centres: Mapping[str, np.ndarray],
    max_iterations: int,
    tolerance: float,
) -> tuple[dict[str, np.ndarray], int]:
    """Run Lloyd's algorithm on each model until no centre moves further than `tolerance`.

    Returns the final centres and the number of iterations run, at most `max_iterations`.
    """
    centres, active_models, n_iterations = dict(centres), set(centres), 0
    while active_models and n_iterations < max_iterations:
        n_iterations += 1
        for model, totals in compute_cluster_totals(
            points, {m: centres[m] for m in active_models}
        ).items():
            old_centres, centres[model] = centres[model], totals.move(centres[model])
            if max_centre_shift(old_centres, centres[model]) <= tolerance:
                active_models.remove(model)
    return centres, n_iterations
