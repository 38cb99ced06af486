"""Applicant growth over a posting's lifetime."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postingmill.functions.fields import LOW_COMPETITION_LIMIT, applicants
from postingmill.functions.times import SECONDS_PER_DAY, parse_iso, seconds_between
from postingmill.operators.picking import first_per_key
from postingmill.postings import FETCH_ORDER, filter_valid_job_ids


def get_records_with_applicants(raw: DataFrame) -> DataFrame:
    """Return records with a valid job id and a parseable applicant count, added as ``applicants``."""
    records = filter_valid_job_ids(raw).filter(F.isnotnull("applicant_count"))
    return records.withColumn("applicants", applicants()).filter(
        F.isnotnull("applicants")
    )


def applicant_growth(raw: DataFrame) -> DataFrame:
    """Compute daily applicant growth between each posting's first and last counts, if at least a day apart."""
    snapshot = F.struct(*FETCH_ORDER, "applicants")
    endpoints = (
        get_records_with_applicants(raw)
        .groupBy("job_id")
        .agg(F.min(snapshot).alias("first"), F.max(snapshot).alias("last"))
    )
    elapsed_seconds = seconds_between(
        F.col("first.fetched_at"), F.col("last.fetched_at")
    )
    growth = endpoints.filter(elapsed_seconds >= SECONDS_PER_DAY).select(
        "job_id",
        F.col("first.applicants").alias("first_applicants"),
        F.col("last.applicants").alias("last_applicants"),
        (elapsed_seconds.cast("double") / SECONDS_PER_DAY).alias("days"),
    )
    return growth.withColumn(
        "per_day",
        (F.col("last_applicants") - F.col("first_applicants")) / F.col("days"),
    )


def competition_by_age(raw: DataFrame, max_age_days: int = 30) -> DataFrame:
    """Aggregate applicant counts by posting age in whole days, counting each posting once per age."""
    age = F.floor(
        seconds_between(parse_iso("posted_at"), F.col("fetched_at")) / SECONDS_PER_DAY
    ).cast("int")
    with_age = get_records_with_applicants(raw).select(
        "job_id", age.alias("age_days"), "ingest_seq", "applicants"
    )
    snapshots = first_per_key(
        with_age.filter(F.col("age_days").between(0, max_age_days)),
        ["job_id", "age_days"],
    )
    return snapshots.groupBy("age_days").agg(
        F.count("*").alias("postings"),
        F.avg("applicants").alias("avg_applicants"),
        (F.count_if(F.col("applicants") <= LOW_COMPETITION_LIMIT) / F.count("*")).alias(
            "low_share"
        ),
    )
