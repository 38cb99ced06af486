"""ETL jobs over a data directory. Without ``output``, they write to a new directory on shared storage."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postingmill.lifecycle.vacancies import VACANCIES_SCHEMA, get_open_vacancies
from postingmill.market.counts import country_breakdown, rank_order
from postingmill.plans import weekly
from postingmill.plans.employer_table import EmployerTable
from postingmill.plans.ingest import ingest_files
from postingmill.plans.jobs_table import RETENTION_DAYS, JobsTable
from postingmill.plans.search_snapshots import SearchSnapshots
from postingmill.postings import clean
from postingmill.reporting.report import ReportOptions, read_outline, write_report
from postingmill.search import selection
from postingmill.sources.backup import backup_postings
from postingmill.sources.csv_export import read_jobs_csv, write_jobs_csv
from postingmill.sources.stores import SnapshotTable
from postingmill.sources.tables import read_table, read_tables
from postingmill.workspace import new_temp_path, materialize


def _resolve_outputs(spark: SparkSession, output: str) -> weekly.Outputs:
    return weekly.Outputs.under(output or new_temp_path(spark, "load"))


def _get_or_create_jobs_table(
    spark: SparkSession, data_dir: str, output: str, name: str | None = None
) -> JobsTable:
    """Return the jobs table under ``output``, seeding it from ``stored_jobs`` if it does not exist."""
    table = JobsTable(spark, _resolve_outputs(spark, output).table, name)
    if not table.exists():
        table.replace(read_table(spark, data_dir, "stored_jobs"))
    return table


def weekly_report_run(
    spark: SparkSession, data_dir: str, *, output: str = ""
) -> DataFrame:
    """Build the backup, jobs table, CSV and report from landed files, and return the report's data rows."""
    outputs = _resolve_outputs(spark, output)
    weekly.run_weekly(read_table(spark, data_dir, "landed_files"), outputs)
    return (
        read_outline(spark, outputs.report)
        .filter(F.isnotnull("section"))
        .select("section", "line")
    )


def ingest_landed_files(
    spark: SparkSession, data_dir: str, *, output: str = ""
) -> DataFrame:
    """Parse landed files into raw records, back them up and quarantine unreadable files."""
    outputs = _resolve_outputs(spark, output)
    return ingest_files(
        read_table(spark, data_dir, "landed_files"), outputs.backup, outputs.quarantine
    )


def fetch_search_postings(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str = "",
    phrases: Sequence[str] = selection.ROLE_PHRASES,
    location: str = selection.LOCATION,
    max_age_days: int = selection.MAX_AGE_DAYS,
    limit: int = selection.MAX_RESULTS,
) -> DataFrame:
    """Select the latest records that match the configured search, and back them up."""
    raw_df = read_table(spark, data_dir, "raw_postings")
    selected_df = materialize(
        selection.select_records(raw_df, phrases, location, max_age_days, limit)
    )
    backup_postings(selected_df, _resolve_outputs(spark, output).backup)
    return selected_df.drop("run_id", "fetched_at")


def clean_postings(
    spark: SparkSession, data_dir: str, *, output: str = ""
) -> DataFrame:
    """Clean the raw records, keep the first per ``job_id`` and export the result as CSV."""
    jobs_df = materialize(clean(read_table(spark, data_dir, "raw_postings")))
    write_jobs_csv(jobs_df, _resolve_outputs(spark, output).csv)
    return jobs_df


def export_clean_csv(
    spark: SparkSession, data_dir: str, *, output: str = ""
) -> DataFrame:
    """Export the jobs table as CSV and return the written values as strings."""
    path = _resolve_outputs(spark, output).csv
    write_jobs_csv(read_table(spark, data_dir, "stored_jobs"), path)
    return read_jobs_csv(spark, path)


def refresh_jobs_table(
    spark: SparkSession, data_dir: str, *, output: str = ""
) -> DataFrame:
    """Overwrite the catalog table ``jobs`` with the newly cleaned records."""
    table = _get_or_create_jobs_table(spark, data_dir, output, weekly.TABLE_NAME)
    table.replace(clean(read_table(spark, data_dir, "raw_postings")))
    return table.read()


def upsert_jobs_table(
    spark: SparkSession, data_dir: str, *, output: str = ""
) -> DataFrame:
    """Upsert raw records into the jobs table by ``job_id`` and return each row with its merge action."""
    table = _get_or_create_jobs_table(spark, data_dir, output)
    table.merge(read_table(spark, data_dir, "raw_postings"))
    return table.read_with_actions().drop("ingest_seq")


def expire_old_postings(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str = "",
    retention_days: int = RETENTION_DAYS,
) -> DataFrame:
    """Archive expired postings and return every row labeled 'live' or 'archive'."""
    table = _get_or_create_jobs_table(spark, data_dir, output)
    table.expire(retention_days)
    output_cols = ["ingest_seq", "job_id", "posted_date"]
    live_df = table.read().select(*output_cols, F.lit("live").alias("place"))
    return live_df.union(table.archive.read().select(*output_cols, F.lit("archive")))


def refresh_search_snapshots(
    spark: SparkSession, data_dir: str, *, output: str = ""
) -> DataFrame:
    """Replace each search's snapshot with the results of its latest successful run."""
    snapshots = SearchSnapshots(
        spark, f"{output or new_temp_path(spark, 'load')}/search_snapshots"
    )
    snapshots.load(*read_tables(spark, data_dir, "raw_postings", "scrape_runs"))
    return snapshots.read()


def analyze_and_report(
    spark: SparkSession, data_dir: str, *, output: str = ""
) -> DataFrame:
    """Write the report and return posting counts by country, the top ten companies and the remote ratio."""
    jobs_df = read_table(spark, data_dir, "stored_jobs")
    write_report(jobs_df, _resolve_outputs(spark, output).report)

    def format_ranking(df: DataFrame, dimension: str) -> DataFrame:
        return df.select(
            F.lit(dimension).alias("analysis"),
            F.col(dimension).alias("name"),
            "job_count",
        )

    analysis = weekly.analyze(jobs_df)
    remote_df = analysis.remote.withColumnRenamed("total", "job_count").withColumn(
        "analysis", F.lit("remote")
    )
    rankings_df = format_ranking(analysis.countries, "country").union(
        format_ranking(analysis.companies, "company")
    )
    return rankings_df.unionByName(remote_df, allowMissingColumns=True).orderBy(
        "analysis", *rank_order("name")
    )


def rerun_from_backup(
    spark: SparkSession, data_dir: str, *, output: str = ""
) -> DataFrame:
    """Back up the raw records, rebuild all outputs from that backup and return the country breakdown."""
    outputs = _resolve_outputs(spark, output)
    backup_postings(read_table(spark, data_dir, "raw_postings"), outputs.backup)
    return country_breakdown(weekly.rebuild_from_backup(spark, outputs))


def open_vacancies_run(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str = "",
    top_companies: int = ReportOptions.top_companies,
    newest_postings: int = ReportOptions.newest_postings,
) -> DataFrame:
    """Overwrite the table of deduplicated open vacancies and write its report."""
    output_dir = output or new_temp_path(spark, "load")
    table = SnapshotTable(spark, f"{output_dir}/vacancies", VACANCIES_SCHEMA)
    table.replace(
        get_open_vacancies(
            *read_tables(spark, data_dir, "raw_postings", "posting_reviews")
        )
    )
    options = ReportOptions(
        top_companies=top_companies, newest_postings=newest_postings
    )
    write_report(table.read(), f"{output_dir}/vacancy_report", options)
    return table.read()


def load_employer_details(
    spark: SparkSession, data_dir: str, *, output: str = ""
) -> DataFrame:
    """Merge the company details of newly landed files into the employer table."""
    table = EmployerTable(spark, f"{output or new_temp_path(spark, 'load')}/employers")
    table.merge(read_table(spark, data_dir, "landed_files"))
    return table.read()
