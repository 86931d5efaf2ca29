"""End-to-end k-means fitting of many models at once, with results independent of partitioning.

A fit is a series of aggregation passes over all points. Partial aggregates can be merged, so a pass
can run in a single task or distributed. Points are rows with a `model` name, `features` and a
pseudo-random `draw`, the source of all per-point randomness during initialisation.
"""

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import partial, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from newsloom.functions.vectors import as_matrix, as_rows
from newsloom.operators.kmeans import KMeansSettings
from newsloom.operators.lloyd import ClusterTotals, squared_distances

# Maps each model to one matrix of centres per start.
States = Mapping[str, np.ndarray]
# Aggregates a batch of points, their draws and their model's state into a summary matrix.
SummariseFn = Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]
# Merges two partial summary matrices row by row.
MergeFn = Callable[[np.ndarray, np.ndarray], np.ndarray]
AggregationPass = Callable[[States, SummariseFn, MergeFn], dict[str, np.ndarray]]

_SUMMARY_SCHEMA = "model string, row bigint, values array<double>"


def fit(
    run_pass: AggregationPass,
    models: Sequence[str],
    n_features: int,
    settings: KMeansSettings,
) -> dict[str, np.ndarray]:
    """Fit each model and return its centres from the start with the lowest final cost."""
    states = _init_centres(run_pass, models, n_features, settings)
    is_active = {model: np.ones(settings.n_starts, bool) for model in models}
    for _ in range(settings.max_iterations):
        active_states = {
            model: states[model] for model in models if is_active[model].any()
        }
        if not active_states:
            break
        for model, totals in run_pass(
            active_states, _compute_totals_per_start, np.add
        ).items():
            per_start = zip(np.split(totals, settings.n_starts), states[model])
            updated = np.array(
                [ClusterTotals(table).move(centres) for table, centres in per_start]
            )
            max_shifts = np.linalg.norm(updated - states[model], axis=2).max(axis=1)
            states[model] = np.where(
                is_active[model][:, None, None], updated, states[model]
            )
            is_active[model] &= max_shifts > settings.tolerance
    costs = {
        model: ClusterTotals(totals).costs.reshape(settings.n_starts, -1).sum(axis=1)
        for model, totals in run_pass(states, _compute_totals_per_start, np.add).items()
    }
    return {
        model: states[model][_argmin_with_tolerance(costs[model])] for model in models
    }


def make_local_pass(points: pa.Table) -> AggregationPass:
    """Build an in-memory aggregation pass over all points of a single model."""
    arrays = as_matrix(points["features"]), points["draw"].to_numpy()
    return lambda states, summarise, merge: {
        m: summarise(*arrays, state) for m, state in states.items()
    }


def make_distributed_pass(points: DataFrame) -> AggregationPass:
    """Build a pass over stored points that broadcasts only states and shuffles only summaries."""

    def run_pass(
        states: States, summarise: SummariseFn, merge: MergeFn
    ) -> dict[str, np.ndarray]:
        states_bc = points.sparkSession.sparkContext.broadcast(dict(states))

        def summarise_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            tables = {}
            for batch in filter(len, batches):
                vectors = as_matrix(batch["features"])
                draws = batch["draw"].to_numpy()
                models = batch["model"].to_pandas()
                for model, indices in models.groupby(models).indices.items():
                    if model in states_bc.value:
                        summary = summarise(
                            vectors[indices], draws[indices], states_bc.value[model]
                        )
                        tables[model] = (
                            merge(tables[model], summary)
                            if model in tables
                            else summary
                        )
            for model, table in tables.items():
                keys = {"model": [model] * len(table), "row": np.arange(len(table))}
                yield pa.record_batch({**keys, "values": as_rows(table)})

        def merge_row(partials: pa.Table) -> pa.Table:
            values = reduce(merge, as_matrix(partials["values"])[:, None])
            return (
                partials[:1]
                .drop_columns("values")
                .append_column("values", as_rows(values))
            )

        by_row = points.mapInArrow(summarise_partition, _SUMMARY_SCHEMA).groupBy(
            "model", "row"
        )
        tables = {model: [] for model in states}
        for model, _, values in sorted(
            by_row.applyInArrow(merge_row, _SUMMARY_SCHEMA).collect()
        ):
            tables[model].append(values)
        states_bc.unpersist()
        return {model: np.array(table) for model, table in tables.items()}

    return run_pass


def _init_centres(
    run_pass: AggregationPass,
    models: Sequence[str],
    n_features: int,
    settings: KMeansSettings,
) -> dict[str, np.ndarray]:
    """Run greedy k-means++ (Arthur and Vassilvitskii, 2007), never choosing duplicate centres."""
    n_trials = 2 + int(math.log(settings.k))
    sample_fn = partial(_sample_candidate_centres, settings.seed, n_trials)
    cost_fn = partial(_compute_candidate_costs, n_trials)
    states = active_states = {
        model: np.empty((settings.n_starts, 0, n_features)) for model in models
    }
    for _ in range(settings.k):
        candidates = {
            model: np.hstack(
                [active_states[model], samples[:, 1:].reshape(-1, n_trials, n_features)]
            )
            for model, samples in run_pass(
                active_states, sample_fn, _merge_candidate_samples
            ).items()
            if np.isfinite(samples[:, 0]).all()
        }
        if not candidates:
            break
        active_states = {}
        for model, costs in run_pass(candidates, cost_fn, np.add).items():
            best = candidates[model][
                np.arange(len(costs)), _argmin_with_tolerance(costs) - n_trials
            ]
            active_states[model] = states[model] = np.hstack(
                [states[model], best[:, None]]
            )
    return states


def _sample_candidate_centres(
    seed: int, n_trials: int, points: np.ndarray, draws: np.ndarray, state: np.ndarray
) -> np.ndarray:
    """Return the smallest sampling key and its point for each start and trial.

    Keys are exponentially distributed, with the squared distance to the nearest centre as the rate.
    Points are therefore sampled in proportion to that squared distance, and partial samples can be
    merged by keeping the smallest key.
    """
    samples = []
    for start, centres in enumerate(state):
        rates = squared_distances(points, centres).min(axis=0) if len(centres) else 1.0
        salts = np.random.default_rng([seed + start, len(centres)]).integers(
            2**63, size=n_trials
        )
        hashes = pd.util.hash_array((salts[:, None] ^ draws).ravel()).reshape(
            n_trials, -1
        )
        variates = -np.log(((hashes >> np.uint64(12)) + 0.5) / 2**52)
        keys = np.divide(
            variates, rates, out=np.full_like(variates, np.inf), where=rates > 0
        )
        samples.append(np.column_stack([keys.min(axis=1), points[keys.argmin(axis=1)]]))
    return np.vstack(samples)


def _merge_candidate_samples(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    return np.where(one[:, :1] <= other[:, :1], one, other)


def _compute_candidate_costs(
    n_trials: int, points: np.ndarray, _: np.ndarray, state: np.ndarray
) -> np.ndarray:
    """Return the cost per start after adding each candidate (the last `n_trials` centres) alone."""
    distances = np.array([squared_distances(points, centres) for centres in state])
    min_distances = distances[:, :-n_trials].min(axis=1, initial=np.inf, keepdims=True)
    return np.minimum(min_distances, distances[:, -n_trials:]).sum(axis=2)


def _compute_totals_per_start(
    points: np.ndarray, _: np.ndarray, state: np.ndarray
) -> np.ndarray:
    return np.vstack([ClusterTotals.of(points, centres).table for centres in state])


def _argmin_with_tolerance(costs: np.ndarray) -> np.ndarray:
    """Return the first index within tolerance of the minimum, so summation order has no effect."""
    return np.isclose(costs, costs.min(axis=-1, keepdims=True), rtol=1e-9).argmax(
        axis=-1
    )
