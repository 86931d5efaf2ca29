"""The completeness check that an item must pass to be stored."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsloom.functions.expressions import has_text, matching_condition_names
from newsloom.schemas import ITEM_FIELDS


def is_missing(field: str) -> Column:
    """Check whether a field is null or empty. Whitespace and null paragraphs count as content."""
    if field == "article":
        return F.coalesce(F.array_size(field), F.lit(0)) == 0
    return ~has_text(field)


def missing_fields() -> Column:
    """Return the names of the row's missing item fields, in `ITEM_FIELDS` order."""
    return matching_condition_names({field: is_missing(field) for field in ITEM_FIELDS})


def is_complete() -> Column:
    """Check whether all of the row's item fields are present."""
    return F.array_size(missing_fields()) == 0


def with_completeness(items: DataFrame) -> DataFrame:
    """Add a `complete` flag and the list of `missing` fields to every item."""
    checked = items.withColumn("missing", missing_fields())
    return checked.withColumn("complete", F.array_size("missing") == 0)


def incomplete_items(items: DataFrame) -> DataFrame:
    """Return `(link, missing)` for every item with a missing field."""
    return with_completeness(items).filter(~F.col("complete")).select("link", "missing")
