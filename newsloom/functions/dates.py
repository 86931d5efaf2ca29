"""Date helpers that are independent of the session's time zone and time parser policy."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from newsloom.functions.expressions import bind, nested_literal
from newsloom.functions.text import lower_case

MONTH_NAMES = (
    "january february march april may june july august september october november december"
).split()
_DATE_PATTERN = r"\A[A-Za-z]+ [0-9]{1,2}, (?!0000)[0-9]{4}\z"
_SECONDS_PER_DAY = 86_400


def publication_month(date_text: Column) -> Column:
    """Return `yyyy-MM` for a valid date in the exact form `March 9, 2015` (any case), else null."""

    def month_if_valid(parts: Column) -> Column:
        month_name = parts[0]
        day = parts[1]
        year = parts[2]
        month_number = F.array_position(
            nested_literal(MONTH_NAMES, "array<string>"), month_name
        )
        year_month = F.concat_ws("-", year, F.lpad(month_number.cast("string"), 2, "0"))
        return F.when(
            F.concat_ws("-", year_month, day).try_cast("date").isNotNull(), year_month
        )

    parts = F.split(lower_case(date_text), ",? ")
    return F.when(date_text.rlike(_DATE_PATTERN), bind(parts, month_if_valid))


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )


def micros_to_datetime(epoch_micros: int) -> datetime:
    """Convert epoch microseconds to a UTC datetime without going through the local time zone."""
    return datetime(1970, 1, 1, tzinfo=UTC) + timedelta(microseconds=epoch_micros)
