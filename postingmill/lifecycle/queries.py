"""Lifecycle queries over a data directory."""

from pyspark.sql import DataFrame, SparkSession

from postingmill.lifecycle import competition, presence, reposts
from postingmill.lifecycle.versions import build_version_history
from postingmill.sources.tables import read_table, overwrite_table
from postingmill.workspace import new_temp_path


def _read_raw_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "raw_postings")


def posting_version_history(
    spark: SparkSession, data_dir: str, *, output: str = ""
) -> DataFrame:
    """Write an SCD Type 2 history of each posting's title, company, location and work type."""
    output_dir = output or new_temp_path(spark, "history")
    return overwrite_table(
        build_version_history(_read_raw_postings(spark, data_dir)),
        f"{output_dir}/posting_versions",
    )


def posting_lifetimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return when each posting was first and last seen, and whether it is still open."""
    return presence.compute_lifetimes(_read_raw_postings(spark, data_dir))


def open_postings_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count open postings per day."""
    return presence.count_open_per_day(_read_raw_postings(spark, data_dir))


def listing_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention rates for weekly cohorts of new postings."""
    return presence.compute_cohort_retention(_read_raw_postings(spark, data_dir))


def listing_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate survival curves by days listed for internships and other jobs."""
    return presence.compute_survival_curves(_read_raw_postings(spark, data_dir))


def applicant_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each posting's daily applicant growth between fetches."""
    return competition.applicant_growth(_read_raw_postings(spark, data_dir))


def competition_by_posting_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate applicant counts by posting age over the first 30 days."""
    return competition.competition_by_age(_read_raw_postings(spark, data_dir))


def reposted_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find vacancies reposted under a new job id with the same company, title and location."""
    return reposts.find_exact_reposts(_read_raw_postings(spark, data_dir))


def repost_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate postings of the same vacancy."""
    return reposts.cluster_reposts(read_table(spark, data_dir, "stored_jobs"))
