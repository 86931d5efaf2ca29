"""Serialise and parse documents as JSON Lines in MongoDB Extended JSON, as used by mongoexport."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsloom.functions.json_objects import item_json, parse_items
from newsloom.schemas import ITEM_FIELDS


def to_json_lines(documents: DataFrame) -> DataFrame:
    """Serialise each document to a JSON `line` column, with `_id` encoded as `{"$oid": ...}`."""
    object_id = F.struct(F.col("doc_id").alias("$oid")).alias("_id")
    return documents.withColumn("line", item_json(object_id))


def read_lines(spark: SparkSession, directory: str) -> DataFrame:
    """Read the export files in a directory into a single `line` column."""
    return spark.read.text(directory).toDF("line")


def parse_json_lines(lines: DataFrame) -> DataFrame:
    """Parse each `line` into document columns, with a rejection `reason` for invalid lines."""
    parsed_df = parse_items(lines, "line", {"_id": "struct<`$oid`: string>"})
    doc_id = F.col("_id")["$oid"]
    reason = F.coalesce("reason", F.when(doc_id.isNull(), "missing_id"))
    return parsed_df.select(
        "line", doc_id.alias("doc_id"), *ITEM_FIELDS, reason.alias("reason")
    )
