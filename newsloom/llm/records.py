"""Store token sequences as length-delimited record files, with an index for random access."""

import io
import re
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import accumulate, batched, groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from newsloom.functions.expressions import nested_literal
from newsloom.llm.batches import (
    SLICE_BYTES,
    as_binaries,
    as_bytes,
    as_lists,
    lengths_to_offsets,
)
from newsloom.llm.framing import TokenSequence, frame, read_record
from newsloom.llm.ordering import id_bounds, range_index
from newsloom.session import get_shuffle_partitions
from newsloom.sources import files

_INDEX_FIELDS = ("shard", "doc_id", "offset", "n_bytes", "ids_before", "n_tokens")
_INDEX_SCHEMA = ", ".join(f"{name} long" for name in _INDEX_FIELDS)
_INDEX_ROWS_PER_BATCH = 10_000
# Captures scheme, authority and path. As in Hadoop, the path is literal, not percent-encoded.
_SPARK_PATH = re.compile(r"([^:]+):(?://([^/]*))?(.*)", re.DOTALL)
# Maps Hadoop-specific URI schemes to their PyArrow equivalents.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


@dataclass(frozen=True)
class RecordFiles:
    """A directory of `records/NNNNNN.tfrecord` shards (see `framing`) and a Parquet `index` table.

    The index stores each record's shard, byte `offset` and `n_bytes`. Spark commits it after all
    shards are written, so its presence marks a complete dataset. Tasks access the directory through
    PyArrow, on a shared mount, HDFS, S3 or GCS. Paths with no scheme use Spark's default filesystem.
    """

    folder: str

    def write(
        self, sequences: DataFrame, id_bytes: int, n_shards: int | None = None
    ) -> None:
        """Write `doc_id` and binary `packed_ids` to a new directory, sorted by id across shards.

        Writes at most `n_shards` shards (default: one per shuffle partition), with one record per
        row. Null `doc_id` values sort first, and ties are broken by `packed_ids`. Null `packed_ids`
        become empty sequences, other columns are ignored, and empty input produces an empty index.
        """
        spark = sequences.sparkSession
        if files.exists(spark, self.folder):
            raise FileExistsError(f"{self.folder} exists already")
        rows = sequences.select(
            F.col("doc_id").cast("long"),
            F.coalesce("packed_ids", F.lit(b"")).alias("packed_ids"),
        )
        bounds = id_bounds(rows, n_shards or get_shuffle_partitions(spark))
        sharded = rows.select(range_index(F.col("doc_id"), bounds).alias("shard"), "*")
        ordered = sharded.repartitionById(len(bounds) + 1, "shard")
        ordered = ordered.sortWithinPartitions("doc_id", "packed_ids")
        uri = self._address(spark)

        def write_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for shard, shard_rows in groupby(_iter_rows(batches), itemgetter(0)):
                shard_sequences = (
                    TokenSequence(doc_id, id_bytes, packed)
                    for _, doc_id, packed in shard_rows
                )
                index_entries = self._write_shard(uri, shard, shard_sequences)
                for entries in batched(index_entries, _INDEX_ROWS_PER_BATCH):
                    columns = [pa.array(column, pa.int64()) for column in zip(*entries)]
                    yield pa.record_batch(columns, _INDEX_FIELDS)

        ordered.mapInArrow(write_shards, _INDEX_SCHEMA).write.parquet(
            f"{self.folder}/index"
        )

    def index(self, spark: SparkSession) -> DataFrame:
        """Read the index as `(shard, offset, n_bytes, doc_id, n_tokens, start)`.

        `start` is the global token offset: the number of tokens in all preceding records.
        """
        index = spark.read.schema(_INDEX_SCHEMA).parquet(f"{self.folder}/index")
        token_counts = dict(index.groupBy("shard").sum("n_tokens").collect())
        shard_starts = accumulate(
            (token_counts.get(i, 0) for i in range(max(token_counts, default=0))),
            initial=0,
        )
        shard_start = F.get(
            nested_literal(list(shard_starts), "array<long>"),
            F.col("shard").cast("int"),
        )
        start = (shard_start + F.col("ids_before")).alias("start")
        return index.select("shard", "offset", "n_bytes", "doc_id", "n_tokens", start)

    def read(self, spark: SparkSession, shuffle_seed: int | None = None) -> DataFrame:
        """Read all records as `(doc_id, start, packed_ids)`, widening token ids to four bytes.

        Rows are returned in file order, or in a deterministic random order if `shuffle_seed` is
        set. Only the index is shuffled, not the record data. A corrupt record raises an error.
        """
        sort_keys = ["shard", "offset"]
        if shuffle_seed is not None:
            sort_keys.insert(0, F.xxhash64(F.lit(shuffle_seed), "doc_id", "start"))
        entries = self.index(spark).repartitionByRange(
            get_shuffle_partitions(spark), *sort_keys
        )
        entries = entries.sortWithinPartitions(*sort_keys).select(
            "shard", "offset", "n_bytes", "start"
        )
        read_entries = partial(self._read_entries, self._address(spark))
        return entries.mapInArrow(
            read_entries, "doc_id long, start long, packed_ids binary"
        )

    def shard_path(self, shard: int) -> str:
        """Return a shard's file path relative to `folder`."""
        return f"records/{shard:06d}.tfrecord"

    def _write_shard(
        self, uri: str, shard: int, sequences: Iterable[TokenSequence]
    ) -> Iterator[tuple]:
        """Write a shard and yield its index entries.

        Retries are idempotent: each attempt writes the same bytes to a hidden temporary file and
        renames it on completion.
        """
        fs, root = pyarrow.fs.FileSystem.from_uri(uri)
        fs.create_dir(f"{root}/records")
        temp_path = f"{root}/records/_attempt-{uuid.uuid4().hex}"
        offset = 0
        ids_before = 0
        with fs.open_output_stream(temp_path, buffer_size=SLICE_BYTES) as stream:
            for sequence in sequences:
                record, n_tokens = frame(sequence), len(sequence.ids())
                stream.write(record)
                yield shard, sequence.doc_id, offset, len(record), ids_before, n_tokens
                offset, ids_before = offset + len(record), ids_before + n_tokens
        fs.move(temp_path, f"{root}/{self.shard_path(shard)}")

    def _read_entries(
        self, uri: str, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        fs, root = pyarrow.fs.FileSystem.from_uri(uri)
        for entries in _batch_index_entries(_iter_rows(batches)):
            sequences = []
            for shard, offset, n_bytes, n_records in _coalesce_reads(entries):
                with fs.open_input_file(f"{root}/{self.shard_path(shard)}") as file:
                    stream = io.BytesIO(file.read_at(n_bytes, offset))
                sequences += [read_record(stream) for _ in range(n_records)]
            yield pa.record_batch(
                {
                    "doc_id": pa.array(
                        [sequence.doc_id for sequence in sequences], pa.int64()
                    ),
                    "start": [start for *_, start in entries],
                    "packed_ids": [
                        sequence.ids().astype("<u4").tobytes() for sequence in sequences
                    ],
                }
            )

    def _address(self, spark: SparkSession) -> str:
        """Resolve `folder` to a URI via Spark, as PyArrow treats bare paths as executor-local."""
        return to_arrow_uri(files.qualify_path(spark, self.folder))


def to_arrow_uri(qualified_path: str) -> str:
    """Convert a fully qualified Spark path to a PyArrow filesystem URI."""
    scheme, authority, path = _SPARK_PATH.fullmatch(qualified_path).groups("")
    return f"{_ARROW_SCHEMES.get(scheme, scheme)}://{authority}{quote(path)}"


def pack_ids(ids: Column | str, id_bytes: int) -> Column:
    """Pack id arrays as little-endian integers. Null arrays become empty; overflow is an error."""

    @F.arrow_udf("binary")
    def pack_batch(id_lists: pa.Array) -> pa.Array:
        flat_ids = (
            id_lists.flatten().fill_null(-1).cast(f"uint{8 * id_bytes}").to_numpy()
        )
        offsets = lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        return as_binaries(flat_ids, offsets).cast(pa.binary())

    return pack_batch(ids)


def unpack_ids(packed_ids: Column | str, id_bytes: int = 4) -> Column:
    """Unpack a binary column into arrays of ids; the inverse of `pack_ids`."""

    @F.arrow_udf("array<long>")
    def unpack_batch(sequences: pa.Array) -> pa.Array:
        data, offsets = as_bytes(sequences.fill_null(b""))
        return as_lists(data.view(f"<u{id_bytes}").astype("i8"), offsets // id_bytes)

    return unpack_batch(packed_ids)


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*batch.to_pydict().values())


def _batch_index_entries(entries: Iterable[tuple]) -> Iterator[list[tuple]]:
    """Batch `(shard, offset, n_bytes, start)` entries, about `SLICE_BYTES` of records at a time."""
    batch, n_bytes = [], 0
    for entry in entries:
        batch.append(entry)
        n_bytes += entry[2]
        if n_bytes >= SLICE_BYTES:
            yield batch
            batch, n_bytes = [], 0
    if batch:
        yield batch


def _coalesce_reads(entries: list[tuple]) -> list[list[int]]:
    """Merge contiguous records into read ranges of `(shard, offset, n_bytes, n_records)`."""
    read_ranges, prev_end = [], None
    for shard, offset, n_bytes, _ in entries:
        if (shard, offset) != prev_end:
            read_ranges.append([shard, offset, 0, 0])
        read_ranges[-1][2] += n_bytes
        read_ranges[-1][3] += 1
        prev_end = shard, offset + n_bytes
    return read_ranges
