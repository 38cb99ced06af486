"""Tests for cleaning and load jobs: idempotency, crash recovery and out-of-order batches."""

import os
from datetime import date, datetime
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from postingmill.plans import queries, weekly
from postingmill.plans.employer_table import EmployerTable
from postingmill.plans.history_table import HistoryTable
from postingmill.plans.jobs_table import JobsTable
from postingmill.plans.search_snapshots import SearchSnapshots
from postingmill.postings import clean
from postingmill.reporting.queries import markdown_report
from postingmill.reporting.report import ReportOptions, read_outline
from postingmill.schemas import JOBS, RAW_POSTINGS, TABLES
from postingmill.sources.backup import backup_postings, read_backup
from postingmill.sources.csv_export import read_jobs_csv, write_jobs_csv
from postingmill.sources.tables import read_table, read_tables
from tests.helpers import (
    SimulatedCrash,
    assert_matches_reference_sql,
    create_df,
    sorted_rows,
    get_query_plan,
    recording,
    settings,
    shuffled_columns,
    stopping_after_commits,
    read_part_files,
    collect_tuples,
)


def test_clean_reports_missing_required_columns(spark):
    with pytest.raises(ValueError, match="columns: job_title, posted_at$"):
        clean(
            create_df(spark, RAW_POSTINGS, []).drop("posted_at", "job_title", "company")
        )


def test_clean_fills_optional_columns_and_drops_unknown_columns(spark):
    schema = (
        "ingest_seq bigint, job_id int, job_title string, location string, posted_at string,"
        " job_insights array<string>"
    )
    rows = [
        (2, 1, "Later", None, None, None),
        (1, 1, "Intern ", "Bonn, Germany", "2025-01-02", ["Hybrid", "Full-time"]),
    ]
    cleaned = clean(
        create_df(spark, schema, rows).withColumn(
            "details", F.create_map(F.lit("staff"), F.lit(5))
        )
    )
    assert cleaned.columns == JOBS.names
    assert collect_tuples(cleaned) == [
        (
            "1",
            "Intern ",
            None,
            "Bonn",
            "Germany",
            datetime(2025, 1, 2),
            "Hybrid",
            True,
            False,
            None,
            None,
            1,
        )
    ]


def test_catalog_table_matches_last_successful_load(spark, messy_dir, tmp_path):
    jobs = read_table(spark, messy_dir, "stored_jobs")
    table = JobsTable(spark, os.path.relpath(tmp_path / "it's here"), "loaded_jobs")
    for loaded in (jobs, jobs.filter("is_remote"), jobs.filter("is_internship")):
        table.replace(loaded)
        assert sorted_rows(spark.sql("SELECT * FROM loaded_jobs")) == sorted_rows(
            loaded
        )

    with pytest.raises(Exception, match="disk full"):
        table.replace(
            jobs.withColumn("title", F.raise_error("disk full").cast("string"))
        )
    assert (
        sorted_rows(spark.table("loaded_jobs"))
        == sorted_rows(table.read())
        == sorted_rows(loaded)
    )


def test_reopening_table_recovers_from_crash_before_catalog_update(
    spark, messy_dir, tmp_path
):
    jobs = read_table(spark, messy_dir, "stored_jobs")
    table = JobsTable(spark, str(tmp_path), "reopened_jobs")
    table.replace(jobs.limit(0))
    with stopping_after_commits(1), pytest.raises(SimulatedCrash):
        table.replace(jobs)
    assert spark.table("reopened_jobs").isEmpty()
    JobsTable(spark, str(tmp_path), "reopened_jobs")
    assert sorted_rows(spark.table("reopened_jobs")) == sorted_rows(jobs)


def test_merging_overlapping_out_of_order_batches_matches_single_merge(
    spark, messy_dir, tmp_path
):
    raw, stored = read_tables(spark, messy_dir, "raw_postings", "stored_jobs")
    table = JobsTable(spark, str(tmp_path))
    table.replace(stored)
    with stopping_after_commits(1), pytest.raises(SimulatedCrash):
        table.merge(raw.filter("ingest_seq >= 1200"))
    for batch_filter in (
        "ingest_seq >= 1200",
        "ingest_seq < 700",
        "ingest_seq BETWEEN 500 AND 1500",
    ):
        table.merge(raw.filter(batch_filter))
    assert_matches_reference_sql(
        table.read_with_actions().drop("ingest_seq"),
        queries.upsert_jobs_table,
        messy_dir,
    )
    assert sorted_rows(table.without_id.read()) == sorted_rows(
        raw.filter("job_id IS NULL OR job_id = ''")
    )


def test_expiry_recovers_from_crash_between_archive_and_delete(
    spark, messy_dir, tmp_path
):
    stored = read_table(spark, messy_dir, "stored_jobs")
    table = JobsTable(spark, weekly.Outputs.under(str(tmp_path)).table)
    table.replace(stored)
    with stopping_after_commits(1), pytest.raises(SimulatedCrash):
        table.expire()
    for _ in range(2):
        result = queries.expire_old_postings(spark, messy_dir, output=str(tmp_path))
        assert_matches_reference_sql(result, queries.expire_old_postings, messy_dir)
    assert sorted_rows(table.read().union(table.archive.read())) == sorted_rows(stored)


def test_snapshots_are_independent_of_load_order(spark, messy_dir, tmp_path):
    raw, run_log = read_tables(spark, messy_dir, "raw_postings", "scrape_runs")
    snapshots = SearchSnapshots(spark, str(tmp_path))
    for run_filter in ("run_id % 3 = 2", "run_id % 3 = 0", "run_id % 3 > 0"):
        snapshots.load(raw.filter(run_filter), run_log.filter(run_filter))
    assert_matches_reference_sql(
        snapshots.read(), queries.refresh_search_snapshots, messy_dir
    )


@pytest.mark.parametrize("order", list(permutations([1, 2])))
def test_newer_empty_run_clears_only_its_own_search_snapshot(spark, tmp_path, order):
    runs = [
        (run, search, datetime(2025, 1, run), None, "succeeded")
        for run, search in {1: 10, 2: 10, 3: 20}.items()
    ]
    run_log = create_df(spark, TABLES["scrape_runs"], runs)
    raw = create_df(
        spark,
        RAW_POSTINGS,
        [{"ingest_seq": run, "run_id": run, "job_id": "1"} for run in (1, 3)],
    )
    snapshots = SearchSnapshots(spark, str(tmp_path))
    for run in (3, *order):
        snapshots.load(
            raw.filter(F.col("run_id") == run), run_log.filter(F.col("run_id") == run)
        )
    assert collect_tuples(snapshots.read().select("search_id", "run_id")) == [(20, 3)]


def test_crashed_weekly_run_recovers_from_backup(spark, messy_dir, tmp_path):
    files = read_table(spark, messy_dir, "landed_files")
    options = ReportOptions(updated_at=datetime(2025, 4, 1))
    baseline, crashed = (
        weekly.Outputs.under(str(tmp_path / name)) for name in ("smooth", "stopped")
    )
    expected = sorted_rows(weekly.run_weekly(files, baseline, options))

    with stopping_after_commits(1), pytest.raises(SimulatedCrash):
        weekly.run_weekly(files, crashed, options)
    for leftover in (
        "jobs_csv/part-99999.csv",
        "report/part-99999-c000.txt",
        "notes/mine.txt",
    ):
        (tmp_path / "stopped" / leftover).parent.mkdir()
        (tmp_path / "stopped" / leftover).write_text("left over\n")
    weekly.rebuild_from_backup(spark, crashed, options)

    assert sorted_rows(spark.table(weekly.TABLE_NAME)) == expected
    assert read_part_files(crashed.report) == read_part_files(baseline.report)
    assert sorted(read_part_files(crashed.csv).splitlines()) == sorted(
        read_part_files(baseline.csv).splitlines()
    )
    assert (tmp_path / "stopped/notes/mine.txt").exists()


def test_incomplete_backup_does_not_overwrite_table(spark, messy_dir, tmp_path):
    raw, stored = read_tables(spark, messy_dir, "raw_postings", "stored_jobs")
    outputs = weekly.Outputs.under(str(tmp_path))
    table = JobsTable(spark, outputs.table)
    table.replace(stored)
    backup_postings(raw, outputs.backup)
    with pytest.raises(Exception, match="disk full"):
        backup_postings(
            raw.withColumn("job_url", F.raise_error("disk full").cast("string")),
            outputs.backup,
        )
    with pytest.raises(FileNotFoundError, match="no complete backup"):
        weekly.rebuild_from_backup(spark, outputs)
    assert table.read().count() == stored.count()


@pytest.mark.parametrize(
    "damage",
    [lambda line: line[:-9] + "\n", lambda line: ""],
    ids=["cut_line", "lost_line"],
)
def test_corrupt_backup_does_not_overwrite_table(spark, messy_dir, tmp_path, damage):
    raw, stored = read_tables(spark, messy_dir, "raw_postings", "stored_jobs")
    outputs = weekly.Outputs.under(str(tmp_path))
    table = JobsTable(spark, outputs.table)
    table.replace(stored)
    backup_postings(raw.limit(5), str(tmp_path / "sound"))
    # Write a deliberately corrupted copy of the backup.
    first_line, remaining_lines = read_part_files(tmp_path / "sound").split("\n", 1)
    (tmp_path / "raw_backup").mkdir()
    (tmp_path / "raw_backup/part-0.json").write_text(
        damage(first_line) + remaining_lines
    )
    (
        tmp_path / "raw_backup" / next((tmp_path / "sound").glob("_COMPLETE*")).name
    ).touch()
    with pytest.raises(Exception, match="is damaged"):
        weekly.rebuild_from_backup(spark, outputs)
    assert table.read().count() == stored.count()


@pytest.mark.parametrize(
    "definition",
    [
        "TABLE {name} USING parquet PARTITIONED BY (is_remote) AS SELECT *",
        "TABLE {name} USING parquet AS SELECT *",
        "TABLE {name} USING parquet PARTITIONED BY (ingest_seq) LOCATION '{folder}' AS SELECT *",
        "TABLE {name} USING parquet LOCATION '{folder}' AS SELECT job_id, 1 AS applicant_count",
        "TABLE {name} USING json LOCATION '{folder}' AS SELECT *",
        "VIEW {name} AS SELECT *",
    ],
)
def test_load_replaces_data_and_schema_of_existing_table(
    spark, messy_dir, tmp_path, definition
):
    name = tmp_path.name
    jobs = read_table(spark, messy_dir, "stored_jobs").filter("ingest_seq > 100")
    source = f"parquet.`{messy_dir}/stored_jobs.parquet` WHERE ingest_seq < -15"
    spark.sql(
        f"CREATE {definition.format(name=name, folder=tmp_path / 'theirs')} FROM {source}"
    )
    JobsTable(spark, str(tmp_path / "table"), name).replace(jobs)
    assert spark.table(name).dtypes == jobs.dtypes and sorted_rows(
        spark.table(name)
    ) == sorted_rows(jobs)
    assert spark.catalog.getTable(name).tableType == "EXTERNAL"
    backup_counts = [
        spark.table(table.name).count()
        for table in spark.catalog.listTables(pattern=f"{name}_replaced_*")
    ]
    assert backup_counts == (
        [] if "LOCATION" in definition or "VIEW" in definition else [3]
    )


def test_load_fails_before_writing_if_temp_view_shadows_table(spark, tmp_path):
    spark.range(1).createTempView("hidden_jobs")
    table = JobsTable(spark, str(tmp_path), "hidden_jobs")
    with pytest.raises(ValueError, match="temporary view"):
        table.replace(create_df(spark, JOBS, []))
    assert not table.exists()


def test_define_creates_empty_table_only_if_missing(spark, messy_dir, tmp_path):
    jobs = read_table(spark, messy_dir, "stored_jobs")
    table = JobsTable(spark, str(tmp_path), "defined_jobs")
    table.define()
    assert (
        spark.table("defined_jobs").dtypes == jobs.dtypes
        and spark.table("defined_jobs").isEmpty()
    )
    table.replace(jobs)
    table.define()
    assert spark.table("defined_jobs").count() == jobs.count()


def test_small_merge_scans_stored_rows_once_without_shuffle(spark, messy_dir, tmp_path):
    raw, stored = read_tables(spark, messy_dir, "raw_postings", "stored_jobs")
    table = JobsTable(spark, str(tmp_path))
    table.replace(stored)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}), recording(
        table, "_publish"
    ) as publish_calls:
        for _ in range(2):
            table.merge(raw.filter("ingest_seq < 0"))
        ((merged, _),) = publish_calls
        assert (
            not shuffled_columns(merged)
            and get_query_plan(merged).count("ReadSchema") == 1
        )


def test_side_outputs_match_query_results(spark, messy_dir, tmp_path):
    outputs = weekly.Outputs.under(str(tmp_path))
    columns = ["job_id", "title", "company", "url"]
    cleaned = queries.clean_postings(spark, messy_dir, output=str(tmp_path))
    exported = read_jobs_csv(spark, outputs.csv)
    assert sorted_rows(exported.select(columns).fillna("")) == sorted_rows(
        cleaned.select(columns).fillna("")
    )

    fetched = queries.fetch_search_postings(spark, messy_dir, output=str(tmp_path))
    assert (
        sorted_rows(read_backup(spark, outputs.backup).select(fetched.columns))
        == sorted_rows(fetched)
        != []
    )

    queries.analyze_and_report(spark, messy_dir, output=str(tmp_path))
    assert_matches_reference_sql(
        read_outline(spark, outputs.report).drop("section"), markdown_report, messy_dir
    )


def test_employer_details_are_independent_of_merge_batching(spark, tmp_path):
    contents = [
        '[{"company": "A", "company_details": {"industry": "Old", "followers": 1}},'
        ' {"company": "\\u0041", "company_details": {"industry": 1, "industry": "I\\"T", "followers": -2}}]',
        '[{"company": "A", "company_details": {"industry": "", "followers": 3.0}},'
        ' {"company": "A", "company_details": {"industry": "Lost", "industry": null, "followers": "4"}},'
        ' {"company": "B", "company_details": {"followers": 9223372036854775808, "x": {"industry": "Nested"}}}]',
        '[{"company": "A", "company_details": "{}"}, {"company": "A", "company_details": [{}]},'
        ' {"company": 7, "company_details": {}}, {"company": "", "company_details": {}}]',
        '[{"company": "A", "company_details": {',
    ]
    file_rows = [
        (file_id, datetime(2025, 1, 9 - file_id), text)
        for file_id, text in enumerate(contents)
    ]
    files = create_df(spark, TABLES["landed_files"], file_rows)
    table = EmployerTable(spark, str(tmp_path))
    with stopping_after_commits(1), pytest.raises(SimulatedCrash):
        table.merge(files)
    for batch_filter in ("file_id > 0", "file_id < 2"):
        table.merge(files.filter(batch_filter))
    assert sorted_rows(table.read()) == [
        ("A", 'I"T', -2, 4, datetime(2025, 1, 9)),
        ("B", None, None, 1, datetime(2025, 1, 8)),
    ]
    assert collect_tuples(table.quarantine.read().select("file_id")) == [(3,)]


def test_reloading_week_overwrites_only_that_week(spark, tmp_path):
    weeks = [date(2025, 1, day) for day in (6, 13, 20)]
    archive = str(tmp_path / "archive")
    table = HistoryTable(spark, str(tmp_path / "history"))

    def export_week(week: date, *titles: str) -> None:
        posted = datetime(2025, 3, 30, 2, 30, 0, 5)
        jobs = [
            {"job_id": "007", "title": title, "posted_date": posted, "is_remote": True}
            for title in titles
        ]
        write_jobs_csv(create_df(spark, JOBS, jobs), f"{archive}/week={week}")

    for week in weeks:
        export_week(week, "null", "")
    table.load(archive)
    export_week(weeks[0], "not loaded again")
    export_week(weeks[1], ' a,"b"\n')
    export_week(weeks[2])
    table.load(archive, weeks[1:])
    assert sorted_rows(table.read().select("week", "title")) == sorted_rows(
        [(weeks[0], "null"), (weeks[0], None), (weeks[1], ' a,"b"\n')]
    )
    typed = (
        table.read()
        .select("job_id", "posted_date", "is_internship", "is_remote")
        .distinct()
    )
    assert collect_tuples(typed) == [("007", datetime(2025, 3, 30, 2, 30), False, True)]
