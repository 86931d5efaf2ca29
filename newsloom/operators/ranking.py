"""Latest-per-key, top-k and global row numbering without shuffling a whole group to one task."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from newsloom.functions.blocks import RANK_SCALE
from newsloom.functions.expressions import nested_literal
from newsloom.session import materialise


def desc_rounded(score_col: str) -> Column:
    """Return a descending sort expression on the score rounded to nine decimal places."""
    return F.rint(F.col(score_col) * RANK_SCALE).desc()


def asc_rounded(score_col: str) -> Column:
    """Return an ascending sort expression on the score rounded to nine decimal places."""
    return F.rint(F.col(score_col) * RANK_SCALE).asc()


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return the row with the greatest `order_by` values per key, plus the group's `extra_aggs`.

    Rows are partially aggregated before the shuffle, so a hot key shuffles one row per task.
    """
    value_cols = [name for name in df.columns if name not in keys]
    latest = F.max_by(F.struct(*value_cols), F.struct(*order_by)).alias("latest")
    return (
        df.groupBy(*keys)
        .agg(latest, *extra_aggs)
        .select("*", "latest.*")
        .drop("latest")
    )


def get_top_k_per_key(
    df: DataFrame,
    keys: Sequence[Column | str],
    order_by: Sequence[Column | str],
    k: int,
) -> DataFrame:
    """Return the first `k` rows per key, sorted by `order_by`, with a 1-based rank in `place`.

    Spark also applies the limit in each task before the shuffle, so a hot key shuffles `k` rows
    per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(F.col("place") <= k)


def add_global_row_number(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add a 0-based global row number following the total order given by `order_by`.

    Rows are range-partitioned, then sorted and numbered within each partition. Only each
    partition's size and first id are collected, to compute its offset.
    """
    partitioned = materialise(
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumns(
            {
                "range_no": F.spark_partition_id(),
                output_col: F.monotonically_increasing_id(),
            }
        )
    )
    partition_stats = partitioned.groupBy("range_no").agg(
        F.count("*").alias("size"), F.min(output_col).alias("first")
    )
    partition_stats = sorted(partition_stats.collect())
    offsets = [0] * (partition_stats[-1].range_no + 1 if partition_stats else 1)
    for stats, start in zip(
        partition_stats,
        accumulate((stats.size for stats in partition_stats), initial=0),
    ):
        offsets[stats.range_no] = start - stats.first
    offset = nested_literal(offsets, "array<bigint>")[F.col("range_no")]
    return partitioned.withColumn(output_col, F.col(output_col) + offset).drop(
        "range_no"
    )
