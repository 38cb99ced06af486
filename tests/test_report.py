"""Tests for the exact Markdown output of the report."""

from dataclasses import replace
from datetime import datetime

import pytest

from postingmill import runs
from postingmill.market.listings import newest_first
from postingmill.reporting import markdown
from postingmill.reporting.per_search import read_search_report, write_search_reports
from postingmill.reporting.report import HEADINGS, ReportOptions, write_report
from postingmill.schemas import JOBS
from postingmill.sources.tables import read_tables
from tests.helpers import create_df, read_part_files, collect_tuples

OPTIONS = ReportOptions("Openings", "This week's finds.", datetime(2025, 1, 6, 7, 8, 9))

EXPECTED_REPORT = r"""# Openings

> Last updated: 2025-01-06 07:08

This week's finds.

---

## Quick Statistics

| Metric | Count |
|---|---|
| **Total Positions** | 2 |
| **Internships** | 1 |
| **Remote-Friendly** | 1 |
| **Companies Hiring** | 1 |
| **Countries** | 1 |
| **Avg. Applicants** | 53.5 |

---

## Opportunities by Country

| Country | Total Jobs | Internships | Remote |
|---|---|---|---|
| Germany | 1 | 1 | 0 |
| N/A | 1 | 0 | 1 |

---

## Top Hiring Companies

| Company | Open Positions | Locations |
|---|---|---|
| **Müller** | 1 | Köln |
| **N/A** | 1 | N/A |

---

## Internship Positions

Found **1 internship positions**:

| Title | Company | Location | Posted | Applicants | Remote | Link |
|---|---|---|---|---|---|---|
| Intern \| 🌍 | Müller | Köln, Germany | 2025-01-02 | over 100 | No | [Apply](https://board.example/1) |

---

## Hidden Gems (Low Competition)

Postings with at most 50 applicants so far:

| Title | Company | Location | Posted | Applicants | Remote | Link |
|---|---|---|---|---|---|---|
| N/A | N/A | N/A, N/A | N/A | 7 | Yes | N/A |

---

## All Recent Opportunities

The newest postings of any kind:

| Title | Company | Location | Posted | Applicants | Remote | Link |
|---|---|---|---|---|---|---|
| Intern \| 🌍 | Müller | Köln, Germany | 2025-01-02 | over 100 | No | [Apply](https://board.example/1) |
| N/A | N/A | N/A, N/A | N/A | 7 | Yes | N/A |

"""


@pytest.fixture
def jobs(spark):
    posted_date = datetime(2025, 1, 2, 3)
    url = "https://board.example/1"
    populated_row = (
        "1",
        "Intern | 🌍",
        "Müller",
        "Köln",
        "Germany",
        posted_date,
        None,
        True,
        False,
        "over 100",
        url,
        1,
    )
    return create_df(
        spark,
        JOBS,
        [
            populated_row,
            (None, None, None, None, None, None, None, False, True, "7", "", 2),
        ],
    )


def test_report_matches_expected_markdown(spark, any_size, jobs, tmp_path):
    assert (
        read_part_files(write_report(jobs, str(tmp_path / "new" / "report"), OPTIONS))
        == EXPECTED_REPORT
    )


def test_empty_input_overwrites_report_with_zeros_and_placeholders(jobs, tmp_path):
    write_report(jobs, str(tmp_path), OPTIONS)
    lines = read_part_files(
        write_report(jobs.limit(0), str(tmp_path), OPTIONS)
    ).splitlines()
    assert [line for line in lines if line.startswith("## ")] == list(HEADINGS.values())
    zero_rows = [f"| **{label}** | 0 |" for label in markdown.STATISTIC_LABELS.values()]
    assert [line for line in lines if line.startswith("|")] == [
        "| Metric | Count |",
        "|---|---|",
        *zero_rows,
    ]
    assert sum(line.startswith("*") for line in lines) == 3


def test_options_change_links_threshold_and_average(jobs, tmp_path):
    options = replace(OPTIONS, with_links=False, max_applicants=60, counts_as_text=True)
    report = read_part_files(write_report(jobs, str(tmp_path), options))
    assert "Link" not in report and "Apply" not in report
    assert "| **Avg. Applicants** | 3.5 |" in report
    assert "at most 60 applicants so far:\n\n*No posting" in report


def test_renders_standalone_listing(jobs):
    assert [
        line
        for (line,) in collect_tuples(
            markdown.listing(jobs, newest_first(), with_link=False)
        )
    ] == [
        "| Title | Company | Location | Posted | Applicants | Remote |",
        "|---|---|---|---|---|---|",
        "| Intern \\| 🌍 | Müller | Köln, Germany | 2025-01-02 | over 100 | No |",
        "| N/A | N/A | N/A, N/A | N/A | 7 | Yes |",
    ]
    assert collect_tuples(markdown.listing(jobs.limit(0), newest_first())) == [
        (markdown.NO_POSTINGS,)
    ]


def test_per_search_reports_match_standalone_reports(spark, messy_dir, tmp_path):
    raw_df, runs_df = read_tables(spark, messy_dir, "raw_postings", "scrape_runs")
    latest_runs_df = runs.latest_runs(runs.successful_runs(runs_df))
    largest_run, typical_run, empty_run, *_ = latest_runs_df.orderBy("run_id").collect()
    raw_df = raw_df.filter(f"run_id != {empty_run.run_id}")
    reports_dir = str(tmp_path / "reports")
    write_search_reports(raw_df, runs_df, reports_dir, OPTIONS)
    for run in (largest_run, typical_run, empty_run):
        run_jobs_df = runs.clean_each_run(
            raw_df, latest_runs_df.filter(f"run_id = {run.run_id}")
        )
        standalone_report = read_part_files(
            write_report(run_jobs_df, str(tmp_path / "alone"), OPTIONS)
        )
        assert (
            "".join(
                f"{line}\n"
                for (line,) in collect_tuples(
                    read_search_report(spark, reports_dir, run.search_id)
                )
            )
            == standalone_report
        )
