"""Spark session setup, checkpointing and partitioning helpers."""

import atexit
import tempfile
import uuid
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from newsloom.schemas import to_struct_type

SESSION_DEFAULTS = {
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Text processing is expensive per byte, so even small shuffles benefit from using all cores.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # Lets streams share Python workers and compiled code with the rest of the session.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with project defaults. Jobs also run on external sessions."""
    builder = SparkSession.builder.appName("newsloom")
    if master:
        builder = builder.master(master)
    return builder.config(map={**SESSION_DEFAULTS, **(settings or {})}).getOrCreate()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named in `spark.checkpoint.dir`; only a local session may go without one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        checkpoint_dir = _create_process_temp_dir()
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def _create_process_temp_dir() -> str:
    """Create a local temporary directory that is removed when the process exits."""
    temp_dir = tempfile.TemporaryDirectory(
        prefix="newsloom-", ignore_cleanup_errors=True
    )
    atexit.register(temp_dir.cleanup)
    return temp_dir.name


def new_work_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialise(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame so it is computed once and survives executor loss."""
    get_checkpoint_dir(frame.sparkSession)
    return frame.checkpoint()


def materialise_with_metrics(frame: DataFrame, *aggregates: Column) -> tuple:
    """Return the checkpointed DataFrame followed by each aggregate, computed in the same pass."""
    observation = Observation()
    metrics = {f"total_{i}": aggregate for i, aggregate in enumerate(aggregates)}
    checkpointed = materialise(
        frame.observe(observation, *(c.alias(name) for name, c in metrics.items()))
    )
    return checkpointed, *map(observation.get.get, metrics)


def write_to_noop_sink(frame: DataFrame) -> None:
    """Evaluate and discard all rows. Streaming state is only saved when the batch is consumed."""
    frame.write.format("noop").mode("append").save()


def create_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame from local rows, passed to the JVM as a single Arrow batch."""
    struct_type = to_struct_type(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    arrow_table = pa.Table.from_pylist(records, to_arrow_schema(struct_type))
    return spark.createDataFrame(arrow_table, struct_type).coalesce(1)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def repartition_small_scan(scan: DataFrame) -> DataFrame:
    """Repartition a scan with too few partitions to use all cores; larger scans aren't shuffled."""
    parallelism = scan.sparkSession.sparkContext.defaultParallelism
    return (
        scan.repartition(parallelism)
        if scan.rdd.getNumPartitions() < parallelism
        else scan
    )


def parallelise_without_shuffle(scan: DataFrame, key: str) -> DataFrame:
    """Parallelise a small scan like `repartition_small_scan`, but without a shuffle.

    Each task rereads its input split and keeps the rows whose key hashes to its bucket.
    """
    n_partitions = max(scan.rdd.getNumPartitions(), 1)
    n_buckets = scan.sparkSession.sparkContext.defaultParallelism // n_partitions
    if n_buckets < 2:
        return scan
    bucket = F.pmod(F.xxhash64(key), F.lit(n_buckets))
    return reduce(DataFrame.union, (scan.where(bucket == i) for i in range(n_buckets)))
