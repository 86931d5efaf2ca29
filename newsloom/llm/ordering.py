"""Range partitioning with precomputed id bounds, so expensive shuffle input is computed once."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsloom.functions.expressions import nested_literal


def id_bounds(df: DataFrame, n_ranges: int) -> list[int]:
    """Return sorted id bounds that split the rows into at most `n_ranges` roughly equal ranges."""
    if n_ranges < 2:
        return []
    probabilities = nested_literal(
        [i / n_ranges for i in range(1, n_ranges)], "array<double>"
    )
    quantiles = df.agg(
        F.percentile_approx("doc_id", probabilities, 10 * n_ranges)
    ).first()[0]
    return sorted(set(quantiles or []))


def range_index(value: Column, bounds: Sequence[int]) -> Column:
    """Count the sorted bounds less than `value` using binary search. Return 0 for null."""
    bounds_col = nested_literal(list(bounds), "array<long>")
    steps = nested_literal(
        [2**bit for bit in reversed(range(len(bounds).bit_length()))], "array<int>"
    )
    return F.aggregate(
        steps,
        F.lit(0),
        lambda n, step: F.when(
            F.get(bounds_col, n + step - 1) < value, n + step
        ).otherwise(n),
    )
