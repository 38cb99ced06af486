"""Render one report per saved search, using a few shuffles shared across all searches.

Report lines are stored in a single Parquet table sorted by ``search_id``. One file per search would create
millions of small files, whereas sorting enables data skipping when reading a single search.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postingmill import runs
from postingmill.reporting.markdown import STATISTIC_LABELS
from postingmill.reporting.report import (
    ReportOptions,
    sort_report_lines,
    compute_report_metrics,
    build_report_lines,
)
from postingmill.sources.folders import get_overwrite_writer
from postingmill.workspace import materialize


def write_search_reports(
    raw_df: DataFrame, log: DataFrame, path: str, options: ReportOptions | None = None
) -> DataFrame:
    """Overwrite the reports using each search's latest successful run, and return their summary metrics.

    A run with no records still produces a report, with zeros and placeholders.
    """
    options = options or ReportOptions()
    keys = ["search_id"]
    latest_runs_df = materialize(
        runs.latest_runs(runs.successful_runs(log)).drop("started_at")
    )
    jobs_df = materialize(
        runs.clean_each_run(raw_df, latest_runs_df).drop(
            "job_id", "run_id", "employment_type"
        )
    )
    metrics_df = materialize(
        latest_runs_df.join(
            compute_report_metrics(jobs_df, options, keys), keys, "left"
        ).fillna(0)
    )
    get_overwrite_writer(
        sort_report_lines(build_report_lines(jobs_df, metrics_df, options, keys), keys),
        path,
    ).save(format="parquet")
    return metrics_df.select("search_id", "run_id", *STATISTIC_LABELS)


def read_search_report(spark: SparkSession, path: str, search_id: int) -> DataFrame:
    """Return the lines of one search's report in display order."""
    return sort_report_lines(
        spark.read.parquet(path).filter(F.col("search_id") == search_id)
    ).select("line")
