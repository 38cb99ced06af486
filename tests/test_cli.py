"""End-to-end CLI tests, from JSON input files to reports and query results."""

import json
import os

import pytest

from postingmill.cli import main
from postingmill.reporting.report import HEADINGS
from tests.helpers import read_part_files, collect_tuples


def test_weekly_run_then_report_and_sql(spark, tmp_path, capsys):
    landing_dir = tmp_path / "landing"
    output_dir = str(tmp_path / "output")
    landing_dir.mkdir()
    # Synthetic data. The first file to land sorts after the second by name, and the last is not UTF-8.
    contents = {
        "b.json": json.dumps(
            [{"job_id": 1, "job_title": "Sales Intern", "location": "Köln, Germany"}]
        ).encode(),
        "a.json": json.dumps(
            [
                {"job_id": "1", "job_title": "Changed"},
                {"job_id": "2", "location": "Wien"},
            ]
        ).encode(),
        "c.json": '[{"job_id": "3", "location": "Köln"}]'.encode("latin-1"),
    }
    for mtime_offset, (name, content) in enumerate(contents.items()):
        (landing_dir / name).write_bytes(content)
        os.utime(landing_dir / name, (1_700_000_000 + mtime_offset,) * 2)

    main(["weekly", str(landing_dir), output_dir])
    assert "remote_percentage" in capsys.readouterr().out
    main(["report", output_dir, "--title", "Openings", "--no-links"])
    report = read_part_files(f"{output_dir}/report")
    assert report.startswith("# Openings\n") and "| **Total Positions** | 2 |" in report
    assert "| Sales Intern | N/A | Köln, Germany | N/A | N/A | No |\n" in report

    main(["rebuild", output_dir])
    assert (
        "| Sales Intern | N/A | Köln, Germany | N/A | N/A | No | N/A |\n"
        in read_part_files(f"{output_dir}/report")
    )

    main(
        [
            "sql",
            output_dir,
            "SELECT upper(title) FROM jobs WHERE city = :city",
            "--parameters",
            "city=Köln",
        ]
    )
    assert "SALES INTERN" in capsys.readouterr().out


def test_query_accepts_options_and_saves_result(spark, messy_dir, tmp_path):
    output_dir = str(tmp_path / "cities")
    main(
        [
            "top_cities_in_country",
            messy_dir,
            "--country",
            "Europe",
            "--limit",
            "1",
            "--save-to",
            output_dir,
        ]
    )
    assert collect_tuples(spark.read.parquet(output_dir).select("city")) == [
        ("Europe",)
    ]


def test_exports_report_for_single_search(spark, messy_dir, tmp_path):
    main(["per_search_reports", messy_dir, "--output", str(tmp_path)])
    main(["search_report", str(tmp_path / "search_reports"), "0", str(tmp_path)])
    headings = [
        line
        for line in read_part_files(tmp_path / "report_0").splitlines()
        if line.startswith("## ")
    ]
    assert headings == list(HEADINGS.values())


def test_exits_with_error_when_jobs_table_is_missing(spark, tmp_path):
    with pytest.raises(SystemExit, match="no jobs table"):
        main(["report", str(tmp_path)])
