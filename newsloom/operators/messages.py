"""Serialisation of items to and from JSON messages."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsloom.functions.json_objects import item_json, parse_items
from newsloom.operators.items import is_missing
from newsloom.operators.joins import lookup_join
from newsloom.schemas import ITEM_FIELDS, POSITION_FIELDS, wire_name

DECODED_FIELDS = (*ITEM_FIELDS, "spider")
MESSAGE_ORDER = ("sent_at", *POSITION_FIELDS)


def encode(items: DataFrame, crawler_name: str, origin: str | None = None) -> DataFrame:
    """Encode items as messages tagged with the crawler name. `origin` names a lineage column."""
    return items.select(
        item_json(F.lit(crawler_name).alias("spider")).alias("msg_value"),
        (F.col(origin) if origin else F.lit(None)).cast("string").alias("origin"),
    )


def decode(records: DataFrame) -> DataFrame:
    """Add the decoded fields to every record, and a `reason` to those that cannot be decoded."""
    return parse_items(records, "msg_value", {"spider": "string"})


def validate_required_fields(decoded: DataFrame) -> DataFrame:
    """Set `reason` (e.g. `missing_title`) where a required field is missing, unless already set."""
    reasons = [
        F.when(is_missing(field), f"missing_{wire_name(field)}")
        for field in ITEM_FIELDS
    ]
    return decoded.withColumn("reason", F.coalesce("reason", *reasons))


def filter_accepted(decoded: DataFrame) -> DataFrame:
    """Return the decoded messages that passed validation."""
    return decoded.filter(F.col("reason").isNull()).drop("reason")


def articles(records: DataFrame) -> DataFrame:
    """Decode records, dropping those that cannot be decoded."""
    return filter_accepted(decode(records))


def filter_rejected(decoded: DataFrame) -> DataFrame:
    """Return invalid messages with their raw payload and rejection reason, for quarantine."""
    failed = decoded.filter(F.col("reason").isNotNull())
    return failed.select(*POSITION_FIELDS, "reason", "msg_value")


def split_by_arrival_time(records: DataFrame, *cutoffs: datetime) -> list[DataFrame]:
    """Split a message log into batches at the given arrival times.

    A record's arrival time is the maximum `sent_at` up to its offset, so each partition is split at
    the lowest offset sent at or after the cutoff. This needs only an aggregation, avoiding a window
    over the whole partition.
    """
    offset = F.col("msg_offset")
    first_offsets = [
        F.min(F.when(F.col("sent_at") >= F.lit(cutoff), offset)) for cutoff in cutoffs
    ]
    boundaries = records.groupBy("msg_partition").agg(
        F.array(*first_offsets).alias("borders")
    )
    joined = lookup_join(records, boundaries, "msg_partition")
    batch_index = F.array_size(F.filter("borders", lambda boundary: offset >= boundary))
    return [
        joined.filter(batch_index == i).drop("borders") for i in range(len(cutoffs) + 1)
    ]
