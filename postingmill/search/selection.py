"""Apply a single search to the raw postings."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame

from postingmill.functions.text import contains_any
from postingmill.functions.times import (
    days,
    max_subquery,
    parse_iso,
    timestamp_ntz_literal,
)

# Default search criteria: entry-level titles in product management and technical sales.
ROLE_PHRASES = (
    "product manager intern",
    "product manager praktikum",
    "product manager werkstudent",
    "junior product manager",
    "associate product manager",
    "product owner intern",
    "product owner praktikum",
    "technical sales intern",
    "sales engineer intern",
    "pre-sales intern",
    "solutions engineer intern",
    "business development intern",
    "sales praktikum",
    "vertrieb praktikum",
)
LOCATION = "Germany"
MAX_AGE_DAYS = 30
MAX_RESULTS = 100


def select_records(
    raw: DataFrame,
    phrases: Sequence[str] = ROLE_PHRASES,
    location: str | None = LOCATION,
    max_age_days: int = MAX_AGE_DAYS,
    limit: int = MAX_RESULTS,
    as_of: datetime | None = None,
) -> DataFrame:
    """Return the latest records that match any title phrase, the location and the maximum posting age.

    Matching is case-insensitive, and an empty or ``None`` location disables that filter. Age is relative to
    ``as_of`` (default: the latest fetch time). Records are returned unchanged and are not deduplicated.
    """
    reference_time = (
        max_subquery(raw, "fetched_at")
        if as_of is None
        else timestamp_ntz_literal(as_of)
    )
    posted_at = parse_iso("posted_at")
    location_matches = (
        raw.filter(contains_any("location", [location])) if location else raw
    )
    return (
        location_matches.filter(contains_any("job_title", filter(None, phrases)))
        .filter(posted_at.between(reference_time - days(max_age_days), reference_time))
        .orderBy(posted_at.desc(), "ingest_seq")
        .limit(limit)
    )
