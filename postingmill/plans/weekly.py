"""The weekly pipeline: landed files, raw backup, jobs table, CSV export and report.

Each step reads the previous step's output and overwrites its own, so rerunning after a failure at any point
produces the same outputs.
"""

import logging
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from postingmill.market import counts
from postingmill.plans.ingest import ingest_files
from postingmill.plans.jobs_table import JobsTable
from postingmill.postings import clean
from postingmill.reporting.report import ReportOptions, write_report
from postingmill.sources.backup import read_backup
from postingmill.sources.csv_export import write_jobs_csv

logger = logging.getLogger(__name__)

TABLE_NAME = "jobs"


@dataclass(frozen=True)
class Outputs:
    """Output paths of the pipeline."""

    backup: str
    quarantine: str
    table: str
    csv: str
    report: str

    @classmethod
    def under(cls, base_dir: str) -> "Outputs":
        """Build the output paths as subdirectories of ``base_dir``. Its other contents are not modified."""
        return cls(
            backup=f"{base_dir}/raw_backup",
            quarantine=f"{base_dir}/unreadable_files",
            table=f"{base_dir}/jobs",
            csv=f"{base_dir}/jobs_csv",
            report=f"{base_dir}/report",
        )


class MarketAnalysis(NamedTuple):
    """Job market summary metrics that accompany a report."""

    countries: DataFrame
    companies: DataFrame
    remote: DataFrame


def run_weekly(
    files_df: DataFrame,
    outputs: Outputs,
    options: ReportOptions | None = None,
    table_name: str = TABLE_NAME,
) -> DataFrame:
    """Run all steps on a table of landed files and return the new jobs table."""
    ingest_files(files_df, outputs.backup, outputs.quarantine)
    return rebuild_from_backup(files_df.sparkSession, outputs, options, table_name)


def rebuild_from_backup(
    spark: SparkSession,
    outputs: Outputs,
    options: ReportOptions | None = None,
    table_name: str = TABLE_NAME,
) -> DataFrame:
    """Rebuild the table, export and report from the backup alone, and return the new jobs table."""
    logger.info("Loading table %s from %s", table_name, outputs.backup)
    table = JobsTable(spark, outputs.table, table_name)
    table.replace(clean(read_backup(spark, outputs.backup)))
    jobs_df = table.read()
    logger.info("Writing %s and %s", outputs.csv, outputs.report)
    write_jobs_csv(jobs_df, outputs.csv)
    write_report(jobs_df, outputs.report, options)
    return jobs_df


def analyze(jobs_df: DataFrame) -> MarketAnalysis:
    """Compute posting counts by country, the top companies and the remote ratio."""
    return MarketAnalysis(
        counts.count_by_country(jobs_df),
        counts.count_by_company(jobs_df),
        counts.remote_ratio(jobs_df),
    )
