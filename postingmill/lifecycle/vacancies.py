"""Derive currently open vacancies from the full fetch history."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postingmill.functions.text import is_filled
from postingmill.functions.times import days, max_subquery
from postingmill.lifecycle.presence import OPEN_WITHIN_DAYS
from postingmill.lifecycle.reposts import vacancy
from postingmill.postings import FETCH_ORDER, derive_clean_fields, filter_valid_job_ids
from postingmill.quality.flags import review_verdicts
from postingmill.schemas import JOBS, RAW_FIELDS, to_ddl

VACANCIES_SCHEMA = f"{to_ddl(JOBS)}, postings bigint, first_seen timestamp_ntz"


def get_open_vacancies(raw: DataFrame, reviews: DataFrame) -> DataFrame:
    """Return one cleaned row per open vacancy, taken from the latest of its open ``postings``.

    Uses that posting's last non-null applicant count. Manual reviews override the keyword-based internship flag.
    """
    sort_key = F.struct(*FETCH_ORDER)
    fields = [
        name for name in RAW_FIELDS.names if name not in ("job_id", "applicant_count")
    ]
    postings = (
        filter_valid_job_ids(raw)
        .groupBy("job_id")
        .agg(
            F.max_by(F.struct(*fields, *FETCH_ORDER), sort_key).alias("newest"),
            F.max_by(
                "applicant_count", F.when(F.isnotnull("applicant_count"), sort_key)
            ).alias("applicant_count"),
            F.min("fetched_at").alias("found_at"),
        )
        .select("job_id", "newest.*", "applicant_count", "found_at")
        .filter(
            F.col("fetched_at")
            >= max_subquery(raw, "fetched_at") - days(OPEN_WITHIN_DAYS)
        )
    )
    vacancies = postings.groupBy(
        F.when(F.forall(vacancy(), is_filled), vacancy()).otherwise(F.array("job_id"))
    ).agg(
        F.max_by(F.struct(*postings.columns), sort_key).alias("newest"),
        F.count("*").alias("postings"),
        F.min("found_at").alias("first_seen"),
    )
    agg_cols = ["postings", "first_seen"]
    cleaned = derive_clean_fields(
        vacancies.select("newest.*", *agg_cols), "ingest_seq", *agg_cols
    )
    reviewed = cleaned.join(review_verdicts(reviews), "job_id", "left")
    return reviewed.withColumn(
        "is_internship", F.coalesce("verdict", "is_internship")
    ).drop("verdict")
