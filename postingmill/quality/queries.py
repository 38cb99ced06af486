"""Data quality queries over a data directory."""

from pyspark.sql import DataFrame, SparkSession

from postingmill.quality import files, flags, records, timing
from postingmill.quality.run_health import run_health
from postingmill.sources.tables import read_table, read_tables
from postingmill.workspace import new_temp_path


def validate_postings(
    spark: SparkSession, data_dir: str, *, output: str = ""
) -> DataFrame:
    """Write accepted and quarantined records separately, and return the quarantined ones with their reasons."""
    path = f"{output or new_temp_path(spark, 'validation')}/validated_postings"
    _, quarantined_df = records.validate(
        read_table(spark, data_dir, "raw_postings"), path
    )
    return quarantined_df.select("ingest_seq", "run_id", "job_id", "reasons")


def audit_landed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each landed file is malformed, empty, missing required fields or a duplicate."""
    return files.audit_files(read_table(spark, data_dir, "landed_files"))


def landed_field_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile source fields, their JSON types and when they first appeared, to detect schema drift."""
    return files.profile_json_fields(read_table(spark, data_dir, "landed_files"))


def raw_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the completeness of each raw field by week."""
    return records.profile_text_fields(read_table(spark, data_dir, "raw_postings"))


def duplicate_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the conflicting values discarded by keeping only the first record per ``job_id``."""
    return records.find_duplicate_conflicts(read_table(spark, data_dir, "raw_postings"))


def scrape_run_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the run log with the ingested records."""
    return run_health(
        *read_tables(spark, data_dir, "raw_postings", "scrape_runs", "saved_searches")
    )


def internship_flag_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often manual labels confirm the internship rule, by the title word that triggered it."""
    return flags.internship_flag_audit(
        *read_tables(spark, data_dir, "raw_postings", "posting_reviews")
    )


def recovered_posting_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover posting dates that are null after cleaning, using other records or fallback date formats."""
    return timing.recover_dates(read_table(spark, data_dir, "raw_postings"))


def arrival_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each week's records by arrival delay in days, to help decide how long to wait before reporting."""
    return timing.arrival_delays(read_table(spark, data_dir, "raw_postings"))
