"""File-based tables stored as plain directories that any Spark application can read."""

import hashlib
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from newsloom.schemas import to_struct_type
from newsloom.session import write_to_noop_sink
from newsloom.sources import files

BATCH_FILE_PREFIX = "batch-"


@dataclass
class Table:
    """A file or directory in any Spark file format, with its schema and default options.

    Writes are staged in a hidden directory and committed once complete, so a failed write leaves
    the table unchanged and a job can overwrite the table it reads. Files are never deleted.
    """

    path: str
    schema: str | StructType
    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)
    # Partition columns, cached to avoid listing a large directory for every micro-batch.
    _layout: list[str] | None = field(
        default=None, init=False, repr=False, compare=False
    )

    def create(self, spark: SparkSession) -> "Table":
        """Ensure that the table exists, so that it can be read before its first write."""
        files.commit_pending_replacement(spark, self.path)
        files.make_dirs(spark, self.path)
        return self

    def read(self, spark: SparkSession, **overrides: str) -> DataFrame:
        """Read the table. `overrides` take precedence over the default options."""
        return self._load(spark, spark.read, overrides)

    def read_stream(self, spark: SparkSession, **overrides: str) -> DataFrame:
        """Read existing and subsequently appended rows as a stream."""
        return self._load(spark, spark.readStream, overrides)

    def read_batch(self, spark: SparkSession, batch_name: str) -> DataFrame:
        """Read only the rows appended under `batch_name`."""
        return self.read(spark, pathGlobFilter=f"{_file_prefix(batch_name)}*")

    def holds(self, spark: SparkSession, batch_name: str) -> bool:
        """Return whether the batch has been appended since the table was last overwritten.

        Also completes an interrupted commit by moving the batch's remaining files into the table.
        """
        is_written = files.exists(spark, self._staging_folder(batch_name))
        if is_written:
            self._move_in(spark, batch_name)
        return is_written

    def append(self, df: DataFrame, batch_name: str | None = None) -> None:
        """Append rows using the table's partitioning. Idempotent when `batch_name` is given."""
        spark = df.sparkSession
        batch_name = batch_name or f"unnamed/{uuid.uuid4().hex}"
        if self.create(spark).holds(spark, batch_name):
            write_to_noop_sink(df)
            return
        if self._layout is None:
            self._layout = self._partition_columns(spark)
        writer = self._writer(df).partitionBy(self._layout)
        files.publish(spark, self._staging_folder(batch_name), writer.save)
        self._move_in(spark, batch_name)

    def append_new(self, df: DataFrame, key_columns: Sequence[str]) -> None:
        """Append only rows whose key is not already in the table, making reruns idempotent."""
        existing_keys_df = (
            self.create(df.sparkSession)
            .read(df.sparkSession)
            .select(*key_columns)
            .distinct()
        )
        self.append(df.join(existing_keys_df, list(key_columns), "anti"))

    def replace(self, df: DataFrame, partition_by: Sequence[str] = ()) -> None:
        """Overwrite the table with `df`."""
        writer = self._writer(df).partitionBy(list(partition_by))
        files.replace(df.sparkSession, self.path, writer.save)
        self._layout = list(partition_by)

    def _staging_folder(self, batch_name: str) -> str:
        """Return the batch's staging directory, which remains after the move as a commit marker."""
        return f"{self.path}/_batches/{batch_name}"

    def _move_in(self, spark: SparkSession, batch_name: str) -> None:
        files.move_data_files(
            spark, self._staging_folder(batch_name), self.path, _file_prefix(batch_name)
        )

    def _partition_columns(self, spark: SparkSession) -> list[str]:
        columns, directory = [], self.path
        while name := files.find_last_glob_match(spark, f"{directory}/*=*"):
            columns.append(name.partition("=")[0])
            directory = f"{directory}/{name}"
        return columns

    def _load(
        self, spark: SparkSession, reader, overrides: Mapping[str, str]
    ) -> DataFrame:
        is_unpartitioned = not self._partition_columns(spark)
        options = {"recursiveFileLookup": is_unpartitioned, **self.options, **overrides}
        return (
            reader.format(self.format)
            .schema(self.schema)
            .options(**options)
            .load(self.path)
        )

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        conformed_df = df.to(to_struct_type(self.schema))
        return conformed_df.write.format(self.format).options(**self.options)


def _file_prefix(batch_name: str) -> str:
    return f"{BATCH_FILE_PREFIX}{hashlib.sha256(batch_name.encode()).hexdigest()[:16]}-"
