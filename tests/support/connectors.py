"""Fake Kafka and MongoDB connectors that record their calls.

No connection is opened. Each read or write saves its options as a JSON file in the local directory
given by the `calls` option. Writes also save their rows.
"""

import json
import sys
import uuid
from datetime import UTC, datetime
from pathlib import Path

from pyspark import cloudpickle
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceWriter,
    WriterCommitMessage,
)

cloudpickle.register_pickle_by_value(sys.modules[__name__])

SENT_AT = datetime(2016, 1, 4, tzinfo=UTC)


def read_recorded_calls(calls_dir: Path) -> list[dict]:
    return [json.loads(file.read_text()) for file in sorted(calls_dir.glob("*.json"))]


def _record_call(options: dict, **extra_fields) -> None:
    call_json = json.dumps(
        {"options": options, **extra_fields}, default=lambda value: value.decode()
    )
    Path(options["calls"], f"{uuid.uuid4().hex}.json").write_text(call_json)


class _RecordingReader(DataSourceReader):
    def __init__(self, options, rows):
        self.options, self.rows = dict(options), rows

    def read(self, partition):
        _record_call(self.options)
        yield from self.rows


class _RecordingWriter(DataSourceWriter):
    def __init__(self, options):
        self.options = dict(options)

    def write(self, rows):
        _record_call(self.options, rows=[row.asDict(recursive=True) for row in rows])
        return WriterCommitMessage()


class Broker(DataSource):
    def schema(self):
        return (
            "key binary, value binary, topic string, partition int, offset bigint, "
            "timestamp timestamp, headers array<struct<key: string, value: binary>>"
        )

    def reader(self, schema):
        headers = [("trace", b"7"), ("origin", b"doc-1")]
        records = [(None, "é".encode(), "news", 3, 2**33, SENT_AT, headers)]
        return _RecordingReader(
            self.options, [*records, (b"key", None, "news", 0, 0, SENT_AT, None)]
        )

    def writer(self, schema, overwrite):
        return _RecordingWriter(self.options)


class Database(DataSource):
    def reader(self, schema):
        document = {"_id": "5685c189", "date": "May 1, 2015", "article": ["A, b", "C"]}
        documents = [
            {**document, "category": category} for category in ("asia", "film")
        ]
        return _RecordingReader(
            self.options, [tuple(map(doc.get, schema.names)) for doc in documents]
        )

    def writer(self, schema, overwrite):
        return _RecordingWriter(self.options)
