"""Employer queries over a data directory."""

from pyspark.sql import DataFrame, SparkSession

from postingmill.employers import activity, identity
from postingmill.sources.tables import read_table, read_tables


def company_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each employer's name variants and combine their posting counts."""
    return identity.merge_name_variants(read_table(spark, data_dir, "stored_jobs"))


def employer_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster company names into employers by shared website."""
    return identity.cluster_companies_by_website(
        *read_tables(spark, data_dir, "stored_jobs", "company_profiles")
    )


def company_group_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up posting counts to each employer's ultimate parent company."""
    return identity.roll_up_to_parent_company(
        *read_tables(spark, data_dir, "stored_jobs", "company_profiles")
    )


def company_hiring_momentum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the week-over-week change in new postings for each employer."""
    return activity.hiring_momentum(read_table(spark, data_dir, "raw_postings"))


def industry_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count postings and internships by industry and employer size."""
    return activity.industry_breakdown(
        *read_tables(spark, data_dir, "raw_postings", "company_profiles")
    )
