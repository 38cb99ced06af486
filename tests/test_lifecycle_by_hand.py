"""Test the lifecycle queries against hand-computed results."""

import pytest

from postingmill.lifecycle import queries
from postingmill.plans.queries import open_vacancies_run
from tests.by_hand import at, date_for_day, rows, table
from tests.helpers import read_part_files


def make_fetch_records(**days_by_job_id: list[int]) -> list[dict]:
    return [
        {"job_id": job_id, "fetched_at": at(day)}
        for job_id, fetch_days in days_by_job_id.items()
        for day in fetch_days
    ]


def test_posting_version_history(answer):
    records = [
        ("a", at(9), None),
        ("a", at(6), None),
        ("a", at(7), None),
        ("a", at(8), ""),
        ("a", at(8), None),
    ]
    raw = table("job_id fetched_at company", *records, ("", at(6), "X"))
    assert answer(queries.posting_version_history, raw_postings=raw) == rows(
        ("a", 1, None, None, None, None, at(6), at(8), 2),
        ("a", 2, None, "", None, None, at(8), at(8), 1),
        ("a", 3, None, None, None, None, at(8), None, 2),
    )


def test_posting_lifetimes(answer):
    end_of_week = at(13, seconds=-1)
    raw = table(
        "job_id run_id fetched_at",
        ("a", 2, at(13)),
        ("a", 1, end_of_week),
        ("a", 1, end_of_week),
        ("b", 1, end_of_week),
    )
    assert answer(
        queries.posting_lifetimes, raw_postings=[*raw, {"fetched_at": at(20)}]
    ) == rows(
        ("a", end_of_week, at(13), 3, 2, 2, True),
        ("b", end_of_week, end_of_week, 1, 1, 1, False),
    )


def test_open_postings_daily(answer):
    raw = [
        *make_fetch_records(a=[8, 6, 6], b=[8], c=[10]),
        {"job_id": "", "fetched_at": at(1)},
    ]
    assert answer(queries.open_postings_daily, raw_postings=raw) == rows(
        (date_for_day(6), 1, 0, 1),
        (date_for_day(7), 0, 0, 1),
        (date_for_day(8), 1, 2, 2),
        (date_for_day(9), 0, 0, 0),
        (date_for_day(10), 1, 1, 1),
    )


def test_listing_retention(answer):
    raw = [
        *make_fetch_records(a=[12, 20], b=[6, 12], c=[13]),
        {"job_id": None, "fetched_at": at(30)},
    ]
    assert answer(queries.listing_retention, raw_postings=raw) == rows(
        (date_for_day(6), 0, 2, 2, 1),
        (date_for_day(6), 1, 2, 1, 0.5),
        (date_for_day(6), 2, 2, 1, 0.5),
        (date_for_day(13), 0, 1, 1, 1),
        (date_for_day(13), 1, 1, 0, 0),
    )


def test_listing_survival(answer):
    assert answer(
        queries.listing_survival,
        raw_postings=make_fetch_records(a=[1], b=[30], c=[1, 3], d=[19, 23]),
    ) == rows(
        (False, 1, 1, 1, 4, 0.75),
        (False, 3, 1, 0, 2, 0.375),
        (False, 5, 0, 1, 1, 0.375),
    )


def test_applicant_growth(answer):
    raw = table(
        "job_id fetched_at applicant_count",
        ("a", at(8, hours=12), "5"),
        ("a", at(8, hours=12), "over 100"),
        ("a", at(6), "1,100 applicants"),
        ("a", at(9), "99999999999"),
        ("b", at(6), "1"),
        ("b", at(7), "1"),
        ("c", at(6), "1"),
        ("c", at(7, seconds=-1), "9"),
    )
    assert answer(queries.applicant_growth, raw_postings=raw) == rows(
        ("a", 1100, 100, 2.5, -400), ("b", 1, 1, 1, 0)
    )


def test_competition_by_posting_age(answer):
    records = [
        ("a", at(1, hours=23), "50"),
        ("a", at(1), "7"),
        ("b", at(1), None),
        ("b", at(1), "51"),
    ]
    records += [
        ("c", at(1, seconds=-1), "1"),
        ("c", at(32, seconds=-1), "2"),
        ("c", at(32), "3"),
        ("", at(2), "4"),
    ]
    raw = [
        {**row, "posted_at": "2025-01-01"}
        for row in table("job_id fetched_at applicant_count", *records)
    ]
    assert answer(queries.competition_by_posting_age, raw_postings=raw) == rows(
        (0, 2, 50.5, 0.5), (30, 1, 2, 1)
    )


def test_reposted_jobs(answer):
    records = [
        ("a", at(9), "Sales Rep"),
        ("b", at(6, hours=23), " sales  REP"),
        ("c", at(9), "sales rep"),
    ]
    records += [
        ("a", at(1), "Sales Rep"),
        ("d", at(6), " "),
        ("e", at(7), " "),
        ("f", at(7), "Sales-Rep"),
    ]
    raw = [
        {**row, "company": "X", "location": "Bonn"}
        for row in table("job_id fetched_at job_title", *records)
    ]
    assert answer(queries.reposted_jobs, raw_postings=raw) == rows(
        ("a", "b", 1, 3), ("c", "b", 2, 0)
    )


def test_repost_families(answer):
    titles = [
        "aa bb cc dd",
        "EE dd cc bb aa (m/w/d)",
        "aa bb cc dd ee ff",
        "aa bb cc",
        "x",
        "x",
    ]
    jobs = [
        {"job_id": str(i), "company": "X", "city": "Bonn", "title": title}
        for i, title in enumerate(titles)
    ]
    jobs += table(
        "company city title",
        ("X", "Graz", titles[0]),
        (None, "Bonn", titles[0]),
        (None, "Bonn", titles[0]),
    )
    assert answer(queries.repost_families, stored_jobs=jobs) == rows(
        (0, "0", 0, 3), (1, "1", 0, 3), (2, "2", 0, 3)
    )


@pytest.mark.parametrize(("vote", "is_internship"), [(False, False), (None, True)])
def test_open_vacancies_run(answer, tmp_path, vote, is_internship):
    raw = table(
        "job_id fetched_at job_title company applicant_count",
        ("closed", at(13, seconds=-1), "Intern", "X", None),
        ("older", at(13), "INTERN ", "X", "1"),
        ("older", at(2), "Other title", "X", None),
        ("newest", at(20), "Intern", "X", None),
        ("newest", at(14), "Intern", "X", "7"),
        ("alone", at(20), "Buyer", "", None),
        ("also alone", at(20), "Buyer", "", None),
    )
    result = answer(
        open_vacancies_run,
        {"output": str(tmp_path / "out"), "top_companies": 1, "newest_postings": 2},
        raw_postings=[{**row, "location": "Bonn"} for row in raw],
        posting_reviews=table(
            "job_id real_internship", ("newest", vote), ("older", True)
        ),
    )
    assert [(row[0], row[7], row[9], *row[-2:]) for row in result] == rows(
        ("newest", is_internship, "7", 2, at(2)),
        ("alone", False, None, 1, at(20)),
        ("also alone", False, None, 1, at(20)),
    )
    report = read_part_files(tmp_path / "out/vacancy_report")
    assert (
        "| **Total Positions** | 3 |" in report
        and "| **** | 2 | Bonn |" in report
        and "**X**" not in report
    )
    assert report.split("## All Recent")[1].count("Bonn, Bonn") == 2
