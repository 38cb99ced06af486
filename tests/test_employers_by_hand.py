"""Test the employer queries against hand-computed results."""

from postingmill.employers import queries
from tests.by_hand import at, date_for_day, rows, table


def make_company_jobs(*companies: str | None) -> list[dict]:
    return [{"company": company} for company in companies]


def test_company_name_variants(answer):
    jobs = make_company_jobs(
        "Müller GmbH & Co. KG",
        "Müller",
        "Muller",
        "AG SE",
        "ag",
        "ag",
        "Co Op B.V.",
        "!",
        None,
    )
    assert answer(queries.company_name_variants, stored_jobs=jobs) == rows(
        ("Müller GmbH & Co. KG", "müller", "Müller", 1, 2),
        ("Müller", "müller", "Müller", 1, 2),
        ("Muller", "muller", "Muller", 1, 1),
        ("AG SE", "ag", "ag", 1, 3),
        ("ag", "ag", "ag", 2, 3),
        ("Co Op B.V.", "co op", "Co Op B.V.", 1, 1),
    )


def test_employer_identity_clusters(answer):
    websites = [
        ("b", "x.example"),
        ("C", "X.EXAMPLE"),
        ("C", "y.example"),
        ("a", "y.example"),
        ("d", ""),
        ("e", ""),
    ]
    profiles = table("company website", *websites, (None, "x.example"), websites[0])
    jobs = make_company_jobs("a", "b", "b", "f", None)
    assert answer(
        queries.employer_identity_clusters, stored_jobs=jobs, company_profiles=profiles
    ) == rows(
        ("a", "C", 3, 3),
        ("b", "C", 3, 3),
        ("C", "C", 3, 3),
        ("d", "d", 1, 0),
        ("e", "e", 1, 0),
        ("f", "f", 1, 1),
    )


def test_company_group_rollup(answer):
    edges = [
        ("a", "y"),
        ("y", "z"),
        ("z", "x"),
        ("x", "y"),
        ("self", "self"),
        ("b", "sold"),
        ("b", "top"),
        ("c", ""),
    ]
    profiles = table("company parent_company", *edges) + table(
        "company parent_company fetched_at", ("c", "top", at(1))
    )
    jobs = make_company_jobs("a", "x", "x", "self", "b", "top", "c", None)
    assert answer(
        queries.company_group_rollup, stored_jobs=jobs, company_profiles=profiles
    ) == rows(
        ("a", "x", 3, 1, 3),
        ("x", "x", 0, 2, 3),
        ("self", "self", 0, 1, 1),
        ("b", "top", 1, 1, 2),
        ("top", "top", 0, 1, 2),
        ("c", "c", 0, 1, 1),
    )


def test_company_hiring_momentum(answer):
    records = [
        ("a", at(13), "Y"),
        ("a", at(12), "X"),
        ("b", at(6), "X"),
        ("c", at(13), "X"),
        ("d", at(27), "X"),
    ]
    raw = table(
        "job_id fetched_at company",
        *records,
        ("e", at(6), None),
        ("e", at(6), "X"),
        ("", at(6), "X")
    )
    assert answer(queries.company_hiring_momentum, raw_postings=raw) == rows(
        ("X", date_for_day(6), 2, 0, 2, 2),
        ("X", date_for_day(13), 1, 2, -1, 3),
        ("X", date_for_day(27), 1, 0, 1, 4),
    )


def test_industry_breakdown(answer):
    snapshots = [
        (6, "Old", 1),
        (6, "IT", 49),
        (7, "IT", 50),
        (8, "IT", 250),
        (9, None, None),
    ]
    profiles = table(
        "company fetched_at industry employees",
        *(("X", at(day), *attributes) for day, *attributes in snapshots)
    )
    raw = [
        {"job_id": str(day), "company": "X", "fetched_at": at(day)}
        for day in range(5, 10)
    ]
    assert answer(
        queries.industry_breakdown,
        raw_postings=[*raw, {"job_title": "Praktikum"}, {"company": "X"}],
        company_profiles=[*profiles, {"industry": "Nameless"}],
    ) == rows(
        (None, "unknown", 3, 1, 1),
        ("IT", "small", 1, 0, 1),
        ("IT", "medium", 1, 0, 1),
        ("IT", "large", 1, 0, 1),
    )
