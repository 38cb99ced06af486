"""Expressions for ``timestamp_ntz`` values that are independent of the session time zone.

Avoid ``timestampdiff``, ``date_format`` and ``date_trunc``: they first convert to the session time zone,
which shifts timestamps that fall in a daylight saving time gap.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postingmill.functions.text import null_if_empty

SECONDS_PER_DAY = 86_400

_DATE = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME = r"[T ]\d\d:\d\d(?::\d\d(?:\.\d+)?)?"
_OFFSET = r"(?:Z|[+-]\d\d(?::?\d\d)?)"
_ISO_TIME = rf"^ *({_DATE}(?:{_TIME}|(?= *\z))){_OFFSET}? *\z"


def parse_iso(text: Column | str) -> Column:
    """Parse an ISO date or datetime as ``timestamp_ntz``, ignoring any offset. Return null for other input."""
    return null_if_empty(F.regexp_extract(text, _ISO_TIME, 1)).try_cast("timestamp_ntz")


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Convert a Python datetime to a ``timestamp_ntz`` literal."""
    return F.lit(timestamp.replace(tzinfo=None).isoformat()).cast("timestamp_ntz")


def days(count: Column | int) -> Column:
    """Return an interval of ``count`` days."""
    return F.make_dt_interval(F.lit(count))


def seconds_between(start: Column, end: Column) -> Column:
    """Return the exact number of seconds from ``start`` to ``end`` as a decimal."""
    return (end - start).cast("decimal(18,6)")


def epoch_micros(timestamp: Column) -> Column:
    """Return the number of microseconds since the Unix epoch."""
    return (
        seconds_between(timestamp_ntz_literal(datetime(1970, 1, 1)), timestamp)
        * 1_000_000
    ).cast("long")


def week_start(timestamp: Column | str) -> Column:
    """Return the Monday on or before the timestamp."""
    return F.trunc(F.to_date(timestamp), "week")


def format_timestamp(timestamp: Column) -> Column:
    """Format the timestamp as ``yyyy-MM-dd HH:mm:ss``."""
    return F.substring_index(timestamp.cast("string"), ".", 1)


def max_subquery(df: DataFrame, column: str) -> Column:
    """Return a column's maximum as a scalar subquery, used to derive the reference time from the data."""
    return df.select(F.max(column)).scalar()
