"""Hiring activity by week, industry and employer size."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postingmill.functions.fields import is_internship
from postingmill.functions.times import week_start
from postingmill.market.counts import internships, job_count
from postingmill.operators.as_of import join_as_of
from postingmill.postings import FETCH_ORDER, get_first_records, filter_valid_job_ids

MEDIUM_MIN_EMPLOYEES = 50
LARGE_MIN_EMPLOYEES = 250


def hiring_momentum(raw: DataFrame) -> DataFrame:
    """Count new postings per company and calendar week, with the week-over-week change and a running total."""
    earliest = F.min(F.struct(*FETCH_ORDER, "company")).alias("earliest")
    jobs = (
        filter_valid_job_ids(raw)
        .groupBy("job_id")
        .agg(earliest)
        .select("earliest.*")
        .filter(F.isnotnull("company"))
    )
    weekly = jobs.groupBy("company", week_start("fetched_at").alias("week")).agg(
        F.count("*").alias("new_postings")
    )

    # Each company has at most one row per week, so window partitions stay small.
    window = Window.partitionBy("company").orderBy(F.unix_date("week"))
    previous_count = F.coalesce(
        F.sum("new_postings").over(window.rangeBetween(-7, -7)), F.lit(0)
    )
    return weekly.withColumns(
        {
            "previous_week": previous_count,
            "change": F.col("new_postings") - previous_count,
            "running_total": F.sum("new_postings").over(window),
        }
    )


def industry_breakdown(raw: DataFrame, profiles: DataFrame) -> DataFrame:
    """Count postings by industry and employer size, using the company profile as of each posting's first record."""
    flagged = raw.withColumn("is_internship", is_internship("job_title"))
    postings = get_first_records(
        flagged, "company", "fetched_at", "is_internship"
    ).drop("job_id", "ingest_seq")
    profile_history = profiles.select(
        "company", "fetched_at", "profile_seq", "industry", "employees"
    )
    size_band = (
        F.when(F.isnull("employees"), "unknown")
        .when(F.col("employees") < MEDIUM_MIN_EMPLOYEES, "small")
        .when(F.col("employees") < LARGE_MIN_EMPLOYEES, "medium")
        .otherwise("large")
    )
    return (
        join_as_of(postings, profile_history, "company", "fetched_at", "profile_seq")
        .groupBy("industry", size_band.alias("size_band"))
        .agg(job_count(), internships(), F.count_distinct("company").alias("companies"))
    )
