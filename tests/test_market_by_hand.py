"""Tests for market queries against hand-computed results."""

import pytest

from postingmill.market import queries
from tests.by_hand import at, date_for_day, rows, table


def test_market_cube(answer):
    postings = [
        ("DE", at(6), True, "X"),
        ("DE", at(12), False, "X"),
        ("DE", None, False, "Y"),
    ]
    postings.append((None, at(13), False, None))
    cube = answer(
        queries.market_cube,
        stored_jobs=table("country posted_date is_remote company", *postings),
    )
    assert [sum(row[5] for row in cube if row[0] == level) for level in range(16)] == [
        4
    ] * 16
    assert [row for row in cube if row[0] in (3, 14, 15)] == rows(
        (3, "DE", date_for_day(6), None, None, 2, 1),
        (3, "DE", None, None, None, 1, 1),
        (3, None, date_for_day(13), None, None, 1, 0),
        (14, None, None, None, True, 1, 1),
        (14, None, None, None, False, 3, 2),
        (15, None, None, None, None, 4, 2),
    )


def test_country_trend_spikes(answer):
    counts = {
        "twice": {1: 70, 29: 5},
        "above": {1: 69, 29: 5},
        "few": {1: 7, 23: 7, 29: 4},
        None: {1: 1},
    }
    jobs = [
        (country, at(day))
        for country, days in counts.items()
        for day, count in days.items()
        for _ in range(count)
    ]
    series = answer(
        queries.country_trend_spikes,
        stored_jobs=table("country posted_date", *jobs, ("few", None)),
    )
    assert len(series) == 3 * 29
    assert {
        ("few", date_for_day(7), 0, 7, None, False),
        ("few", date_for_day(8), 0, 0, None, False),
    } < set(series)
    assert [row for row in series if row[4] is not None or row[5]] == rows(
        ("twice", date_for_day(29), 5, 5, 2.5, False),
        ("above", date_for_day(29), 5, 5, 69 / 28, True),
        ("few", date_for_day(29), 4, 11, 0.5, False),
    )


def test_posting_hour_profile(answer):
    # Day 89 is the Sunday when European DST starts, skipping 02:00 to 03:00.
    jobs = [
        (at(6), True),
        (at(13, minutes=59), False),
        (at(13, seconds=-1), False),
        (at(89, hours=2.5), True),
    ]
    profile = answer(
        queries.posting_hour_profile,
        stored_jobs=table("posted_date is_internship", *jobs, (None, True)),
    )
    assert len(profile) == 168
    assert [row for row in profile if row[2]] == rows(
        (1, 0, 2, 1, 0.5), (7, 23, 1, 0, 0.25), (7, 2, 1, 1, 0.25)
    )


def test_resolve_bare_locations(answer):
    bare = [
        (location, location, True)
        for location in ("Spain", "Spain", "Greater Baden Area", "Graz", "spain", "")
    ]
    qualified = [
        ("Vigo", "Spain", False),
        ("Spain", "Peru", False),
        ("Baden", "CH", False),
        ("Baden", "AT", False),
    ]
    jobs = table(
        "city country is_remote",
        *bare,
        *qualified,
        ("Graz", "AT", True),
        ("Baden", "CH", True)
    )
    assert answer(queries.resolve_bare_locations, stored_jobs=jobs) == rows(
        ("Spain", 2, "country", "Spain"),
        ("Greater Baden Area", 1, "city", "AT"),
        ("Graz", 1, "unknown", None),
        ("spain", 1, "unknown", None),
    )


def test_split_job_insights(answer):
    insights = [
        "Remote ",
        "HYBRID",
        "Remote",
        None,
        "€ 5",
        "$9/hr",
        "£1",
        "part-time",
        "Gym",
        "Gym",
    ]
    raw = table(
        "job_id job_insights",
        ("a", insights),
        ("a", ["Contract"]),
        (None, None),
        (None, ["Gym"]),
        ("", []),
    )
    assert answer(queries.split_job_insights, raw_postings=raw) == rows(
        (0, "a", "HYBRID", "part-time", "$9/hr", 4),
        (2, None, None, None, None, 0),
        (4, "", None, None, None, 0),
    )


@pytest.mark.parametrize(
    "query",
    [
        queries.jobs_per_company,
        queries.top_cities,
        queries.top_companies_locations,
        queries.newest_opportunities,
    ],
)
def test_rankings_respect_limit(answer, query):
    jobs = [{"company": str(i), "city": str(i)} for i in range(30)]
    assert len(answer(query, {"limit": 25}, stored_jobs=jobs)) == 25
