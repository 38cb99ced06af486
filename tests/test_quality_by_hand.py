"""Tests for data quality queries against hand-computed results."""

from postingmill.quality import queries
from tests.by_hand import at, date_for_day, rows, table
from tests.helpers import collect_tuples


def test_validate_postings(answer, spark, tmp_path):
    raw = table(
        "run_id job_id job_title posted_at applicant_count",
        (1, "a", "", None, None),
        (1, "a", "T", " 2025-01-06T10:00:00.5+01:00 ", "over 1"),
        (2, "a", " ", "2024-02-29", None),
        (1, None, None, "2025-02-29", "many"),
        (1, "", "T", "", ""),
        (1, "", "T", None, "0"),
        (1, " ", "T", None, None),
    )
    assert answer(
        queries.validate_postings, {"output": str(tmp_path / "out")}, raw_postings=raw
    ) == rows(
        (0, 1, "a", "missing_title"),
        (1, 1, "a", "repeated_id"),
        (3, 1, None, "missing_id,missing_title,bad_date,bad_applicants"),
        (4, 1, "", "missing_id,bad_date,bad_applicants"),
        (5, 1, "", "missing_id"),
    )
    stored = spark.read.parquet(str(tmp_path / "out/validated_postings")).orderBy(
        "ingest_seq"
    )
    assert collect_tuples(
        stored.filter("verdict = 'accepted'").select("ingest_seq")
    ) == [(2,), (6,)]
    assert [row.asDict() for row in stored.select(*raw[0]).collect()] == raw


def test_audit_landed_files(answer):
    split = '[{"job_id": null, "job_title": 1}, {"location": 1, "posted_at": 1, "job_insights": 1}]'
    nested = '[{"Job_ID": 1, "job_title": 1, "location": {"posted_at": 1}, "job_insights": 1}]'
    files = table(
        "content",
        (split,),
        (nested,),
        ("[]",),
        ("[{",),
        ("[{",),
        (split,),
        ("[ ]",),
        ("[{",),
    )
    assert answer(queries.audit_landed_files, landed_files=files) == rows(
        (0, "ok", 2, None, None),
        (1, "missing_fields", 1, "job_id,posted_at", None),
        (2, "empty", 0, None, None),
        (3, "malformed", None, None, None),
        (4, "malformed", None, None, 3),
        (5, "ok", 2, None, 0),
        (6, "empty", 0, None, None),
        (7, "malformed", None, None, 3),
    )


def test_raw_field_profile(answer):
    raw = table(
        "fetched_at company",
        (at(6), "a"),
        (at(7), "A"),
        (at(8), "a"),
        (at(9), ""),
        (at(13, seconds=-1), None),
    )
    profile = answer(
        queries.raw_field_profile,
        raw_postings=[*raw, {"fetched_at": at(13), "company": "🌍é"}],
    )
    assert (
        len(profile) == 2 * 8
        and (date_for_day(6), "job_url", 5, 5, 0, 0, None) in profile
    )
    assert [row for row in profile if row[1] == "company"] == rows(
        (date_for_day(6), "company", 5, 1, 1, 3, 1),
        (date_for_day(13), "company", 1, 0, 0, 1, 2),
    )


def test_duplicate_conflicts(answer):
    raw = table(
        "job_id company",
        ("a", "X"),
        ("a", "x"),
        ("a", None),
        ("a", "X"),
        (None, None),
        (None, ""),
        ("", "Y"),
    )
    assert answer(queries.duplicate_conflicts, raw_postings=raw) == rows(
        ("a", "company", "X", 2, None), (None, "company", None, 1, "")
    )


def test_scrape_run_health(answer):
    runs = [(1, 0, at(6, seconds=9.9), "succeeded")] * 2 + [
        (2, 1, None, None),
        (3, 9, at(6), "failed"),
    ]
    assert answer(
        queries.scrape_run_health,
        raw_postings=table("run_id job_id", (1, "a"), (1, "a"), (1, ""), (4, None)),
        scrape_runs=table("run_id search_id finished_at status", *runs),
        saved_searches=table("max_results", (3,), (None,)),
    ) == rows(
        (1, True, 0, "succeeded", 9, 3, 1, True),
        (2, True, 1, None, None, 0, 0, False),
        (3, True, 9, "failed", 0, 0, 0, None),
        (4, False, None, None, None, 1, 0, None),
    )


def test_internship_flag_audit(answer):
    titles = [
        ("a", "International-Intern"),
        ("a", "Intern"),
        ("b", "INTERN"),
        ("c", "an intern"),
        ("d", None),
    ]
    labels = [
        ("a", 1, False),
        ("b", 1, True),
        ("b", 1, True),
        ("b", 2, False),
        ("c", 1, True),
        ("c", 2, None),
    ]
    reviews = [
        (job_id, at(day), label)
        for job_id, day, label in [*labels, ("d", 1, True), ("z", 1, True)]
    ]
    assert answer(
        queries.internship_flag_audit,
        raw_postings=table("job_id job_title", *titles, ("", "Intern")),
        posting_reviews=table("job_id reviewed_at real_internship", *reviews),
    ) == rows(("international", 1, 1, 0), ("intern", 2, 1, 1), (None, 1, 1, 1))


def test_recovered_posting_dates(answer):
    raw = table(
        "job_id posted_at",
        ("a", "2 days ago"),
        ("a", "03.01.2025"),
        ("a", "2025-01-02"),
        ("a", "2025-01-01"),
    )
    raw += table(
        "job_id posted_at",
        ("b", "1 day ago"),
        ("c", "30.02.2025"),
        ("d", "2025-01-01"),
        ("e", None),
    )
    raw += table("job_id posted_at", ("e", "02.01.2025"), ("", "1 day ago"))
    assert answer(queries.recovered_posting_dates, raw_postings=raw) == rows(
        ("a", "2 days ago", date_for_day(2), "iso"),
        ("b", "1 day ago", date_for_day(5), "relative"),
        ("c", "30.02.2025", None, None),
        ("e", None, date_for_day(2), "day_first"),
    )


def test_arrival_delays(answer):
    raw = table(
        "fetched_at", (at(10),), (at(14),), (at(13, seconds=1),), (at(13),), (at(11),)
    )
    assert answer(queries.arrival_delays, raw_postings=raw) == rows(
        (date_for_day(6), 0, 1),
        (date_for_day(6), 3, 1),
        (date_for_day(13), 0, 2),
        (date_for_day(13), 1, 1),
    )
