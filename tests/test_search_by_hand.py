"""Tests for the search queries against manually computed results."""

import math

import pytest

from postingmill.search import queries
from tests.by_hand import at, rows, table


@pytest.mark.parametrize("long_limit", [None, 1_000_000])
def test_saved_search_matches(answer, long_limit):
    raw_postings = table(
        "job_id job_title location posted_at",
        ("a", "Sales Lead", "Bonn, Germany", "2025-01-04"),
        ("b", "presales", None, "2025-01-04"),
        ("c", "Sales", "GERMANY", "2025-01-03 23:59:59"),
        ("d", "Lead", "Graz", "2025-01-06"),
        ("e", "Sales", "Germany", "2025-01-06 00:00:01"),
        ("d", "Sales", "Germany", "2025-01-05"),
    )
    searches = table(
        "phrases location max_age_days max_results",
        (["SALES", "lead", None], "germany", 2, None),
        (["sales"], "", None, long_limit),
        (["sales", "lead"], None, None, 2),
        (["sales"], None, None, 0),
        (["", "s_les"], None, None, None),
    )
    actual = answer(
        queries.saved_search_matches, raw_postings=raw_postings, saved_searches=searches
    )
    assert actual[0] == (0, 1, "a", "Sales Lead", at(4))
    assert [row[:3] for row in actual[1:]] == [
        (1, 1, "a"),
        (1, 2, "b"),
        (1, 3, "c"),
        (2, 1, "d"),
        (2, 2, "a"),
    ]


def test_search_phrase_yield(answer):
    assert answer(
        queries.search_phrase_yield,
        stored_jobs=table(
            "title is_internship",
            ("Sales sales", True),
            ("PRESALES", False),
            (None, True),
        ),
        saved_searches=table(
            "phrases",
            (["Sales", "sales", "", None],),
            (["SALES", " sales", "%"],),
            (None,),
        ),
    ) == rows(("sales", 2, 2, 1), (" sales", 1, 1, 1), ("%", 1, 0, 0))


def test_best_search_phrases(answer):
    titles = [
        ("a b", True),
        ("a b", True),
        ("B", True),
        ("a c", True),
        ("c", True),
        ("c", False),
        (None, True),
    ]
    assert answer(
        queries.best_search_phrases,
        stored_jobs=table("title is_internship", *titles),
        saved_searches=table("phrases", (["c", "B", "a", "a b", ""],)),
    ) == [(1, "a", 3, 3), (2, "b", 1, 4), (3, "c", 1, 5)]


def test_ranked_title_search(answer):
    jobs = table(
        "title",
        ("Intern",),
        ("Product, product x y z",),
        ("intern!",),
        ("Interns",),
        ("?",),
        (None,),
    )
    # BM25 inputs: four titles contain tokens, with an average length of two tokens.
    intern_score = math.log(2) * 2.2 / 1.75
    product_score = math.log(1 + 3.5 / 1.5) * 4.4 / 4.55
    actual = answer(queries.ranked_title_search, stored_jobs=jobs)
    assert [row[:2] for row in actual] == [(1, 1), (2, 0), (3, 2)]
    assert [row[-1] for row in actual] == pytest.approx(
        [product_score, intern_score, intern_score]
    )


def test_rising_title_terms(answer):
    recent = [
        ("AI ai", at(56, hours=23)),
        ("ai rare", at(29)),
        ("ai rare", at(30)),
        ("ai rare", at(31)),
    ]
    earlier = [
        ("ai rare", at(29, seconds=-1)),
        (None, at(1)),
        ("ai rare", at(1, seconds=-1)),
        ("ai rare", None),
    ]
    actual = answer(
        queries.rising_title_terms,
        stored_jobs=table("title posted_date", *recent, *earlier),
    )
    assert actual == [("ai", 4, 1, pytest.approx((5 / 5) / (2 / 3)))]


def test_run_over_run_changes(answer):
    runs = [
        (9, at(1), "succeeded"),
        (2, at(2), "succeeded"),
        (5, at(2), "failed"),
        (3, at(2), "succeeded"),
    ]
    run_log = table("run_id started_at status", *runs, runs[1], (4, at(3), "succeeded"))
    records = [
        (9, "a", "A"),
        (9, "b", "B"),
        (2, "a", "A first"),
        (2, "a", "A second"),
        (2, "", "-"),
        (5, "c", "C"),
    ]
    assert answer(
        queries.run_over_run_changes,
        raw_postings=table("run_id job_id job_title", *records, (4, "a", None)),
        scrape_runs=[{**run, "search_id": 7} for run in run_log],
    ) == rows(
        (7, 2, 9, "b", "gone", "B"),
        (7, 3, 2, "a", "gone", "A first"),
        (7, 4, 3, "a", "new", None),
    )


def test_discovery_lag(answer):
    lags = [
        ("a", 99),
        ("a", 0),
        ("b", 10.9),
        ("c", 20),
        ("d", 30),
        ("e", -0.5),
        ("e", 5),
        ("", 1),
    ]
    records = [
        {"job_id": job_id, "fetched_at": at(6, seconds=lag), "posted_at": "2025-01-06"}
        for job_id, lag in lags
    ]
    assert answer(
        queries.discovery_lag,
        raw_postings=[*records, {"job_id": "f"}, {**records[0], "run_id": 2}],
        scrape_runs=table(
            "run_id search_id status", (1, 7, "failed"), (1, 7, "failed")
        ),
    ) == [(7, 4, 10, 30)]


def test_search_exclusive_finds(answer):
    assert answer(
        queries.search_exclusive_finds,
        raw_postings=table(
            "run_id job_id", (1, "a"), (2, "a"), (1, "b"), (3, "b"), (4, "a"), (3, "")
        ),
        scrape_runs=table("run_id search_id", (1, 7), (2, 7), (3, 8)),
    ) == [(7, 2, 1, 0.5), (8, 1, 0, 0)]
