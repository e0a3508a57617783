"""Parsing and calendar fields for timestamps without a time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

CALENDAR_PARTS = {"hour": F.hour, "month": F.month, "year": F.year}

_DATE_PATTERN = r"(?!0000)\d\d\d\d-\d\d-\d\d"
_TIME_PATTERN = r"\d\d:\d\d(?::\d\d(?:\.\d{1,6}+)?+)?+"
_TIMESTAMP_PATTERN = rf"^ *+{_DATE_PATTERN}(?:[ T]{_TIME_PATTERN})?+ *+\z"


def parse_timestamp_ntz(column: str) -> Column:
    """Parse ``yyyy-MM-dd[ HH:mm[:ss[.SSSSSS]]]`` as a ``timestamp_ntz``; anything else is null.

    The regex rejects looser formats that a cast accepts, such as a bare year or a time zone
    suffix, and the cast rejects invalid dates and times.
    """
    text = F.col(column)
    return F.when(text.rlike(_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


def calendar_parts(column: str) -> dict[str, Column]:
    """Return the hour (0 to 23), month (1 to 12) and year of a timestamp, keyed by name."""
    return {name: extract(column) for name, extract in CALENDAR_PARTS.items()}
