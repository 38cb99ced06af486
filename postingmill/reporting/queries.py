"""Reporting jobs over a data directory. Without ``output``, they write to a new directory on shared storage."""

from pyspark.sql import DataFrame, SparkSession

from postingmill.reporting import report
from postingmill.reporting.per_search import write_search_reports
from postingmill.sources.tables import read_table, read_tables
from postingmill.workspace import new_temp_path


def _write_report_and_read_outline(
    spark: SparkSession, data_dir: str, output: str, counts_as_text: bool
) -> DataFrame:
    path = f"{output or new_temp_path(spark, 'report')}/report"
    options = report.ReportOptions(counts_as_text=counts_as_text)
    report.write_report(read_table(spark, data_dir, "stored_jobs"), path, options)
    return report.read_outline(spark, path).select("position", "line")


def markdown_report(
    spark: SparkSession, data_dir: str, *, output: str = ""
) -> DataFrame:
    """Write the report from the stored jobs table and return its numbered headings and data rows."""
    return _write_report_and_read_outline(spark, data_dir, output, counts_as_text=False)


def text_mode_report(
    spark: SparkSession, data_dir: str, *, output: str = ""
) -> DataFrame:
    """Write the report with applicant counts averaged and ranked as text, for comparison with legacy reports."""
    return _write_report_and_read_outline(spark, data_dir, output, counts_as_text=True)


def report_summary_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Markdown rows of the report's statistics, country and company tables."""
    jobs_df = read_table(spark, data_dir, "stored_jobs")
    statistics_df = report.statistic_lines(
        report.compute_report_metrics(jobs_df, report.ReportOptions())
    )
    return report.sort_report_lines(
        statistics_df.unionByName(report.ranking_lines(jobs_df))
    ).select("section", "line")


def report_listing_lines(
    spark: SparkSession, data_dir: str, *, with_links: bool = True
) -> DataFrame:
    """Return the Markdown rows of the report's three listings."""
    options = report.ReportOptions(with_links=with_links)
    lines_df = report.listing_lines(read_table(spark, data_dir, "stored_jobs"), options)
    return report.sort_report_lines(lines_df).select("section", "line")


def per_search_reports(
    spark: SparkSession, data_dir: str, *, output: str = ""
) -> DataFrame:
    """Write a report for each search from its latest successful run and return each report's summary metrics."""
    raw_df, run_log_df = read_tables(spark, data_dir, "raw_postings", "scrape_runs")
    return write_search_reports(
        raw_df,
        run_log_df,
        f"{output or new_temp_path(spark, 'reports')}/search_reports",
    )
