"""Document store backends: a file-based table or a MongoDB collection."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from urllib.parse import parse_qs, urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from newsloom import schemas
from newsloom.sources.tables import Table

_STORE_FIELDS = ("doc_id", *schemas.ITEM_FIELDS)
_MONGO_FIELDS = ("_id", *map(schemas.wire_name, schemas.ITEM_FIELDS))


@dataclass(frozen=True)
class MongoCollection:
    """A collection of news documents, accessed through the MongoDB Spark connector (10 or later).

    The connector pushes down predicates such as the category filter. Reads prefer a secondary
    unless the URI sets its own `readPreference`.
    """

    uri: str
    database: str
    collection: str = "news"
    options: Mapping[str, str] = field(default_factory=dict)
    format: str = "mongodb"

    def create(self, spark: SparkSession) -> "MongoCollection":
        """No-op: a collection that does not exist yet reads as empty."""
        return self

    def read(self, spark: SparkSession, **overrides: str) -> DataFrame:
        """Read documents with the store's column names, applying `overrides` to the options."""
        field_pairs = zip(_MONGO_FIELDS, StructType.fromDDL(schemas.DOCUMENT_SCHEMA))
        schema = StructType(
            [StructField(name, column.dataType) for name, column in field_pairs]
        )
        reader = spark.read.format(self.format).schema(schema)
        options = self._options(_with_secondary_read_preference(self.uri)) | overrides
        return reader.options(**options).load().toDF(*_STORE_FIELDS)

    def append(self, df: DataFrame, batch_name: str | None = None) -> None:
        """Upsert documents by id, so that replaying a batch is idempotent."""
        documents = df.select(*_STORE_FIELDS).toDF(*_MONGO_FIELDS)
        options = {
            "operationType": "replace",
            "upsertDocument": "true",
            **self._options(self.uri),
        }
        documents.write.format(self.format).mode("append").options(**options).save()

    def _options(self, uri: str) -> dict[str, str]:
        namespace = {"database": self.database, "collection": self.collection}
        return {"connection.uri": uri, **namespace, **self.options}


def _with_secondary_read_preference(uri: str) -> str:
    parts = urlsplit(uri)
    if "readpreference" in parse_qs(parts.query.lower()):
        return uri
    query = "&".join(filter(None, [parts.query, "readPreference=secondaryPreferred"]))
    return parts._replace(path=parts.path or "/", query=query).geturl()


Store = Table | MongoCollection
