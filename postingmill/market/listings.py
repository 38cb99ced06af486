"""Job listings for applicants.

Applicant counts are strings such as "over 100 applicants" and are compared by their parsed number. With
``as_text`` they are compared lexicographically instead, so "100 applicants" sorts before "50". That ranking is
incorrect, but reproduces legacy reports from a loosely typed database.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postingmill.functions.fields import LOW_COMPETITION_LIMIT, applicants
from postingmill.operators.picking import top_rows

NEWEST_LISTING_LIMIT = 20
LOW_COMPETITION_LISTING_LIMIT = 15

_SUMMARY_COLUMNS = ["title", "company", "city", "country", "posted_date"]
_DETAIL_COLUMNS = ["is_remote", "applicant_count", "url"]


def newest_first() -> list[Column]:
    """Return the listing sort order: ``posted_date`` descending with nulls last, then ingestion order."""
    return [F.desc_nulls_last("posted_date"), F.asc("ingest_seq")]


def internships(jobs: DataFrame) -> DataFrame:
    """Return all internship postings, newest first."""
    return (
        jobs.filter("is_internship")
        .orderBy(*newest_first())
        .select(*_SUMMARY_COLUMNS, *_DETAIL_COLUMNS)
    )


def applicant_sort_key(as_text: bool = False) -> Column:
    """Return the sort key for applicant counts: the parsed number, or the raw string if ``as_text`` is set."""
    return F.col("applicant_count") if as_text else applicants()


def is_low_competition(max_applicants: int, as_text: bool = False) -> Column:
    """Check whether a posting has a known applicant count of at most ``max_applicants``."""
    return applicant_sort_key(as_text) <= (
        str(max_applicants) if as_text else max_applicants
    )


def newest(
    jobs: DataFrame,
    limit: int = NEWEST_LISTING_LIMIT,
    *,
    as_text: bool = False,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return the newest postings, breaking ties by ascending applicant count with nulls first."""
    sort_order = [
        F.desc_nulls_last("posted_date"),
        F.asc_nulls_first("applicants"),
        "ingest_seq",
    ]
    return _select_listing_columns(
        top_rows(
            jobs.withColumn("applicants", applicant_sort_key(as_text)),
            sort_order,
            limit,
            by,
        ),
        by,
    )


def low_competition(
    jobs: DataFrame,
    max_applicants: int = LOW_COMPETITION_LIMIT,
    limit: int = LOW_COMPETITION_LISTING_LIMIT,
    *,
    as_text: bool = False,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return the postings with the fewest applicants among those with at most ``max_applicants``."""
    return _select_listing_columns(
        _rank_by_fewest_applicants(jobs, max_applicants, limit, by, as_text), by
    )


def low_competition_internships_per_city(
    jobs: DataFrame,
    max_applicants: int = LOW_COMPETITION_LIMIT,
    limit: int = LOW_COMPETITION_LISTING_LIMIT,
) -> DataFrame:
    """Return the internships with the fewest applicants per city and country, skipping rows where either is null."""
    location_cols = ["city", "country"]
    ranked = _rank_by_fewest_applicants(
        jobs.filter("is_internship").dropna(subset=location_cols),
        max_applicants,
        limit,
        location_cols,
    )
    return ranked.select(
        *location_cols,
        "position",
        "job_id",
        "title",
        "company",
        "posted_date",
        "applicants",
        "url",
    )


def _rank_by_fewest_applicants(
    jobs: DataFrame,
    max_applicants: int,
    limit: int,
    by: Sequence[str],
    as_text: bool = False,
) -> DataFrame:
    eligible_jobs = jobs.filter(is_low_competition(max_applicants, as_text))
    with_sort_key = eligible_jobs.withColumn("applicants", applicant_sort_key(as_text))
    return top_rows(with_sort_key, ["applicants", *newest_first()], limit, by)


def _select_listing_columns(ranked: DataFrame, by: Sequence[str]) -> DataFrame:
    return ranked.select(
        *by, "position", *_SUMMARY_COLUMNS, "is_internship", *_DETAIL_COLUMNS
    )
