"""Corpus readers and row key helpers that handle null or duplicate ids."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from newsloom.sources import files

DOCUMENT = "doc_id long, text string, lang string, source string, n_chars long"
# Spark's minimum input split size for a file scan.
_MIN_SPLIT_BYTES = 4 * 2**20
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def use_small_batches(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python workers to 4 MB, unless a limit is already configured."""
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, 4 * 2**20)


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the `documents` table, repartitioning it if it is too small for one split per core."""
    use_small_batches(spark)
    path = f"{data_dir}/documents.parquet"
    n_cores = spark.sparkContext.defaultParallelism
    docs = spark.read.schema(DOCUMENT).parquet(path)
    is_small = files.get_total_bytes(spark, path) < n_cores * _MIN_SPLIT_BYTES
    return docs.repartition(n_cores, "doc_id") if is_small else docs


def read_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the benchmark items to exclude from training, as `(item_id, text)`."""
    return spark.read.parquet(f"{data_dir}/benchmark.parquet").select("item_id", "text")


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read `(doc_id, quality, toxic)` for the annotated documents. Labels are 0, 1 or null."""
    return spark.read.parquet(f"{data_dir}/labels.parquet").select(
        "doc_id", "quality", "toxic"
    )


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def assign_fold(n_folds: int) -> Column:
    """Assign a fold from the CRC32 of `doc_id` cast to a string. Null ids go to fold 0."""
    return F.crc32(null_to_empty(F.col("doc_id").cast("string"))) % n_folds


def row_key() -> Column:
    """Build a composite join key from the id and text hash. It sorts by id, nulls last."""
    return F.struct(
        F.isnull("doc_id").alias("has_no_id"),
        "doc_id",
        F.xxhash64("text").alias("text_hash"),
    )


def wrap_with_key(docs: DataFrame, key: Column) -> DataFrame:
    """Return `(key, row)`, nesting all columns in `row` so intermediate columns cannot collide."""
    return docs.select(key.alias("key"), F.struct("*").alias("row"))


def unwrap_rows(df: DataFrame, *result_columns: str) -> DataFrame:
    """Flatten the `row` struct and add `result_columns`, replacing fields of the same name."""
    field_names = df.schema["row"].dataType.names
    columns = {name.lower(): F.col("row")[name].alias(name) for name in field_names}
    return df.select(
        *(columns | {name: F.col(name) for name in result_columns}).values()
    )


def deterministic_uniform(*seeds: Column | str) -> Column:
    """Hash the seeds to a uniform value in the open interval (0, 1), stable across task retries."""
    return (F.shiftrightunsigned(F.xxhash64(*seeds), 12) + 0.5) / 2.0**52
