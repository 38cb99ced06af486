"""Test the column functions on hand-picked values."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from postingmill.functions import fields, pay, text, times
from tests.helpers import create_df, collect_tuples


@pytest.fixture
def check(spark):
    def assert_cases(column_fn, cases: dict) -> None:
        df = create_df(spark, "value string", zip(cases))
        assert (
            dict(collect_tuples(df.select("value", column_fn(F.col("value"))))) == cases
        )

    return assert_cases


def test_extracts_city_and_country(check):
    cases = {
        "Lyon, Rhône, France": ["Lyon", "France"],
        "Europe": ["Europe", "Europe"],
        "Lyon,France": ["Lyon,France", "Lyon,France"],
        "Lyon, ": ["Lyon", ""],
        "": [None, None],
        None: [None, None],
    }
    check(
        lambda location: F.array(
            fields.extract_city(location), fields.extract_country(location)
        ),
        cases,
    )


def test_parses_iso_timestamps(check):
    valid_cases = {
        "2025-01-02": datetime(2025, 1, 2),
        " 2025-01-02 ": datetime(2025, 1, 2),
        "2025-01-02 03:04": datetime(2025, 1, 2, 3, 4),
        "2025-01-02T03:04:05.1234567Z": datetime(2025, 1, 2, 3, 4, 5, 123_456),
        "2025-03-30T02:30:00-0800": datetime(2025, 3, 30, 2, 30),
    }
    invalid_values = [
        None,
        "",
        "now",
        "2025",
        "2025-1-2",
        "2025-02-30",
        "2025-01-02T",
        "2025-01-02\n",
        "0000-01-01",
    ]
    invalid_values += [
        "2025-01-02 25:00:00",
        "2025-01-02 03:04:05 CET",
        "03:04:05",
        "24.11.2024",
    ]
    check(times.parse_iso, valid_cases | dict.fromkeys(invalid_values))


def test_time_arithmetic_ignores_daylight_saving(check):
    midnight = times.timestamp_ntz_literal(datetime(2025, 3, 30))
    cases = {
        "2025-03-30 02:30:00": 9_000,
        "2025-03-31": 86_400,
        "2025-03-29 23:59:59.5": -0.5,
    }
    check(
        lambda timestamp: times.seconds_between(midnight, times.parse_iso(timestamp)),
        cases,
    )
    week_cases = {
        "2025-03-30 23:59:59": date(2025, 3, 24),
        "2025-03-31": date(2025, 3, 31),
    }
    check(lambda timestamp: times.week_start(times.parse_iso(timestamp)), week_cases)


def test_flags_match_substrings_and_are_never_null(check):
    check(
        fields.is_internship,
        {
            "International Buyer": True,
            "PRAKTIKANTIN": True,
            "Werkstudent": False,
            None: False,
        },
    )
    null_string = F.lit(None).cast("string")
    cases = {"Remote, Spain": True, "REMOTE": True, "Hybrid": False, None: False}
    check(lambda location: fields.is_remote(location, null_string), cases)
    check(lambda work_type: fields.is_remote(null_string, work_type), cases)


def test_parses_applicant_counts(check):
    cases = {
        "7": [7, 7],
        " 58 applicants": [58, 58],
        "over 100 applicants": [100, 0],
        "1,200 applicants": [1200, 1],
        "2147483648": [None, 0],
        "": [None, 0],
        None: [None, None],
    }
    check(
        lambda count: F.array(
            fields.applicants(count), fields.parse_leading_number(count)
        ),
        cases,
    )


def test_parses_and_annualizes_pay_ranges(check):
    valid_cases = {
        "€1,300/month - €1.5K/month": [15_600.0, 18_000.0],
        "$21.40/hr": [44_512.0, 44_512.0],
        "£100K/yr - £71.5K/yr": [100_000.0, 71_500.0],
        f"€{10**30}/yr": [1e30, 1e30],
    }
    invalid_values = [
        None,
        "€ negotiable",
        "€48k/yr",
        "€1,30/hr",
        "€9/hr - $9/hr",
        "€9/hr - €9/yr",
        "€9/hr-€9/hr",
        "€9/hr\n",
    ]
    cases = valid_cases | dict.fromkeys(invalid_values)
    check(
        lambda value: F.when(
            pay.is_pay_range(value), F.array(*pay.annualize_range(value))
        ),
        cases,
    )


@pytest.mark.parametrize("padding", [0, 5])
def test_contains_any_matches_literally_regardless_of_term_count(check, padding):
    terms = ["C++ (m", "a.b\\", "Ü\n"] + [f"unused {i}" for i in range(padding)]
    cases = {
        "c++ (M/w)": True,
        "A.B\\": True,
        "ü\n": True,
        "axb\\": False,
        "cc (m": False,
        None: False,
    }
    check(lambda title: text.contains_any(title, terms), cases)


@pytest.mark.parametrize(
    ("keyword", "match", "miss"),
    [
        ("Pro_uct", "a pro🌍uct", "prouct"),
        ("a%b", "a\n\nb", "ba"),
        ("o'neil", "o'neil", "oneil"),
        ("a\\_", "a\\b", "a_"),
    ],
)
def test_keywords_support_like_wildcards_without_escaping(check, keyword, match, miss):
    check(
        lambda title: text.matches_keyword(title, keyword),
        {match: True, miss: False, None: None},
    )


def test_tokenizes_and_normalizes_text(check):
    check(
        text.words,
        {"B2B-Käufer_in (m/w) b2b": ["b2b", "käufer", "in", "m", "w", "b2b"], "🌍": []},
    )
    check(
        text.word_set, {"B2B-Käufer_in (m/w) b2b": ["b2b", "in", "käufer"], None: None}
    )
    check(text.squashed, {" Sales\t\n Intern ": "sales intern"})
    check(text.composed, {"Müller": "Müller", "": "", None: None})
