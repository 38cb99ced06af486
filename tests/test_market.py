"""Tests for parameters, rounding and tie-breaking in the common queries."""

from datetime import datetime

import pytest

from postingmill.market import counts, listings
from postingmill.market.adhoc import run_sql
from postingmill.schemas import JOBS, RAW_POSTINGS
from postingmill.search.selection import select_records
from tests.helpers import create_df, collect_tuples


@pytest.fixture
def jobs_with(spark):
    def build_jobs(**columns: list):
        rows = [
            dict(zip(columns, values)) for values in zip(*columns.values(), strict=True)
        ]
        defaults = {"is_internship": False, "is_remote": False}
        return create_df(
            spark,
            JOBS,
            [{"ingest_seq": seq, **defaults, **row} for seq, row in enumerate(rows)],
        )

    return build_jobs


def test_percentage_rounds_half_up_and_average_rounds_half_even(jobs_with):
    assert collect_tuples(
        counts.remote_ratio(jobs_with(is_remote=[True] + [False] * 15))
    ) == [(1, 15, 16, 6.3)]
    assert (
        counts.summary_stats(jobs_with(applicant_count=["7", "6", "6", "6"]))
        .first()
        .avg_applicants
        == 6.2
    )
    assert (
        counts.summary_stats(jobs_with(applicant_count=["7"] + ["0"] * 19))
        .first()
        .avg_applicants
        == 0.4
    )


def test_open_ended_applicant_counts_lower_raw_average(jobs_with):
    texts = (
        ["over 100 applicants"] * 11
        + [f"{count} applicants" for count in (100, 58, 98, 57, 20)]
        + [None] * 4
    )
    stats = counts.summary_stats(jobs_with(applicant_count=texts)).first()
    assert (stats.avg_applicants, stats.avg_applicants_raw) == (89.6, 20.8)


def test_low_competition_with_numeric_and_string_comparison(jobs_with):
    jobs = jobs_with(
        applicant_count=[
            "100 applicants",
            "50 applicants",
            "50",
            "6 applicants",
            "51",
            None,
        ]
    )

    def get_applicant_counts(**options) -> list[str]:
        return [
            row.applicant_count
            for row in listings.low_competition(jobs, **options).collect()
        ]

    assert get_applicant_counts() == ["6 applicants", "50 applicants", "50"]
    assert (
        get_applicant_counts(max_applicants=49)
        == get_applicant_counts(limit=1)
        == ["6 applicants"]
    )
    assert get_applicant_counts(as_text=True) == ["100 applicants", "50"]


def test_count_by_city_treats_country_as_literal(jobs_with):
    jobs = jobs_with(
        city=["Abidjan", None, "Bouaké", "Bonn"],
        country=["Côte d'Ivoire"] * 3 + ["Germany"],
    )
    assert collect_tuples(counts.count_by_city(jobs, "Côte d'Ivoire", limit=None)) == [
        ("Bouaké", 1),
        ("Abidjan", 1),
        (None, 1),
    ]
    assert collect_tuples(counts.count_by_city(jobs, "' OR '' = '")) == []
    assert collect_tuples(counts.count_by_city(jobs, "", limit=1)) == [
        ("Bouaké", "Côte d'Ivoire", 1)
    ]


def test_run_sql_prevents_injection_and_drops_temp_view(spark, jobs_with):
    jobs, sql = (
        jobs_with(country=["Germany", "x' OR 'a' = 'a"]),
        "SELECT ingest_seq FROM jobs WHERE country = :country",
    )
    assert collect_tuples(run_sql(jobs, sql, {"country": "x' OR 'a' = 'a"})) == [(1,)]
    assert not any(
        table.isTemporary for table in spark.catalog.listTables(pattern="jobs")
    )


def test_run_sql_preserves_existing_temp_view(spark, jobs_with):
    spark.range(3).createTempView("jobs")
    try:
        assert collect_tuples(
            run_sql(jobs_with(country=["Germany"]), "SELECT count(*) FROM jobs")
        ) == [(1,)]
        assert spark.table("jobs").count() == 3
    finally:
        spark.catalog.dropTempView("jobs")


def test_search_date_range_is_inclusive(spark):
    times = [
        "2025-01-02 23:59:59",
        "2025-01-03",
        "2025-01-10T00:00:00+05:00",
        "2025-01-10 00:00:01",
        "yesterday",
    ]
    records = [
        {"ingest_seq": seq, "job_title": "BUYER", "posted_at": time}
        for seq, time in enumerate(times)
    ]
    raw = create_df(spark, RAW_POSTINGS, records)

    def get_matching_seqs(phrases: list[str], location: str | None) -> list[int]:
        matches = select_records(
            raw, phrases, location, max_age_days=7, as_of=datetime(2025, 1, 10)
        )
        return [row.ingest_seq for row in matches.collect()]

    assert get_matching_seqs(["Buy", "yer"], None) == [2, 1]
    assert (
        get_matching_seqs(["buyer"], "Germany") == get_matching_seqs([""], None) == []
    )
