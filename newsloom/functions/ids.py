"""Deterministic document ids, derived from the row so that a retried task writes the same ids."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def link_id(link: Column | str = "link") -> Column:
    """Return the link's SHA-256 hex digest, used as the id when storing one document per link."""
    return F.sha2(link, 256)


def timestamped_id(stored_at: Column, *key_columns: Column | str) -> Column:
    """Build an id that is unique per `key_columns` and prefixed with the storage timestamp.

    Like the store's native ids, it starts with eight hex digits of epoch seconds, so a link's
    highest id is its latest document whichever job stored it. The next five hold microseconds.
    """
    seconds = F.lpad(F.hex(F.unix_seconds(stored_at)), 8, "0")
    micros = F.lpad(F.hex(F.pmod(F.unix_micros(stored_at), F.lit(1_000_000))), 5, "0")
    digest = F.sha2(F.concat_ws("\n", *key_columns), 256).substr(1, 27)
    return F.concat(F.lower(F.concat(seconds, micros)), digest)
