"""A copy of the document store, partitioned by category to allow partition pruning."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from newsloom import schemas
from newsloom.session import materialise_with_metrics, get_shuffle_partitions
from newsloom.sources.tables import Table

# Caps dedicated partitions: a category needs at least 1 / MAX_OWN_FOLDERS of all documents for one.
MAX_OWN_FOLDERS = 1_000
# Number of hash buckets for the long tail of rare categories. Each file is sorted by category.
SHARED_FOLDERS = 8


@dataclass(frozen=True)
class CategoryPartitionedStore:
    """Documents stored at `path`, with a dedicated partition for each frequent category.

    Categories come from URLs and may contain any character, so partitions are named with a safe
    prefix and a hash. The category itself remains a data column and keeps its exact value.
    """

    path: str

    def replace(self, documents: DataFrame) -> None:
        """Overwrite the copy with `documents`, converting empty categories to null."""
        category = F.col("category")
        normalised_df = documents.withColumn("category", F.nullif(category, F.lit("")))
        counts_df, n_docs = materialise_with_metrics(
            normalised_df.groupBy(category).count(), F.sum("count")
        )
        fraction = F.col("count") / F.lit(n_docs)
        n_writers = F.ceil(
            fraction * 4 * get_shuffle_partitions(documents.sparkSession)
        )
        frequent_df = counts_df.filter(fraction >= 1 / MAX_OWN_FOLDERS).select(
            category,
            _dedicated_partition_name(category).alias("folder"),
            n_writers.alias("n_writers"),
        )
        salted_df = normalised_df.join(
            F.broadcast(frequent_df), "category", "left"
        ).withColumns(
            {
                "folder": F.coalesce("folder", _shared_partition_name(category)),
                "writer": F.pmod(F.xxhash64("doc_id"), "n_writers"),
            }
        )
        # Frequent categories are salted in proportion to their size. Rebalancing then coalesces
        # small shuffle partitions and splits any that are still skewed, including shared buckets.
        rebalanced_df = salted_df.hint("rebalance", "folder", "writer")
        self._table.replace(
            rebalanced_df.sortWithinPartitions("folder", category), ["folder"]
        )

    def read(self, spark: SparkSession, category: str | None = None) -> DataFrame:
        """Read all documents, or one category by pruning to its two candidate partitions."""
        documents = self._table.read(spark)
        if category is not None:
            value = F.lit(category)
            partition_filter = F.col("folder").isin(
                _dedicated_partition_name(value), _shared_partition_name(value)
            )
            documents = documents.filter(
                partition_filter & (F.col("category") == value)
            )
        return documents.drop("folder")

    @property
    def _table(self) -> Table:
        return Table(self.path, f"{schemas.DOCUMENT_SCHEMA}, folder string")


def _dedicated_partition_name(category: Column) -> Column:
    safe_prefix = F.regexp_extract(category, "^[A-Za-z0-9]{0,32}", 0)
    return F.concat_ws("-", safe_prefix, F.hex(F.xxhash64(category)))


def _shared_partition_name(category: Column) -> Column:
    return F.concat(
        F.lit("shared_"), F.pmod(F.xxhash64(category), F.lit(SHARED_FOLDERS))
    )
