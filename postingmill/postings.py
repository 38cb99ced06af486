"""Shared transformations for cleaning, filtering and deduplicating raw postings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postingmill.functions import fields
from postingmill.functions.text import is_filled
from postingmill.functions.times import parse_iso
from postingmill.operators.picking import first_per_key, last_per_key
from postingmill.schemas import RAW_FIELDS

REQUIRED_FIELDS = ("job_id", "job_title", "location", "posted_at", "job_insights")

# Sort key that orders a posting's records from oldest to newest.
FETCH_ORDER = ["fetched_at", "ingest_seq"]


def clean(raw_df: DataFrame) -> DataFrame:
    """Clean and deduplicate by ``job_id``, keeping the first ingested record. Null IDs form a single group.

    Raises ValueError listing any missing required columns. Missing optional columns are treated as null.
    """
    missing_cols = [
        name for name in (*REQUIRED_FIELDS, "ingest_seq") if name not in raw_df.columns
    ]
    if missing_cols:
        raise ValueError(
            f"Raw postings lack required columns: {', '.join(missing_cols)}"
        )
    typed_cols = {
        field.name: (
            F.col(field.name) if field.name in raw_df.columns else F.lit(None)
        ).cast(field.dataType)
        for field in RAW_FIELDS
    }
    return derive_clean_fields(
        get_first_records(raw_df.withColumns(typed_cols), *RAW_FIELDS.names),
        "ingest_seq",
    )


def derive_clean_fields(raw_df: DataFrame, *extra_cols: str) -> DataFrame:
    """Return the cleaned fields of every record, followed by ``extra_cols``. Strings are never trimmed."""
    return raw_df.select(
        "job_id",
        F.col("job_title").alias("title"),
        "company",
        fields.extract_city("location").alias("city"),
        fields.extract_country("location").alias("country"),
        parse_iso("posted_at").alias("posted_date"),
        fields.extract_employment_type("job_insights").alias("employment_type"),
        fields.is_internship("job_title").alias("is_internship"),
        fields.is_remote("location", "work_type").alias("is_remote"),
        "applicant_count",
        F.col("job_url").alias("url"),
        *extra_cols,
    )


def filter_valid_job_ids(raw_df: DataFrame) -> DataFrame:
    """Return the records whose ``job_id`` is neither null nor empty."""
    return raw_df.filter(is_filled("job_id"))


def get_first_records(raw_df: DataFrame, *columns: str) -> DataFrame:
    """Return ``job_id``, ``ingest_seq`` and ``columns`` from the record with the lowest ``ingest_seq`` per ID."""
    return first_per_key(
        raw_df.select(*dict.fromkeys(["job_id", "ingest_seq", *columns])), ["job_id"]
    )


def get_latest_records(raw_df: DataFrame) -> DataFrame:
    """Return the most recently fetched record per ``job_id``. Ingestion order only breaks ties."""
    return last_per_key(raw_df, ["job_id"], FETCH_ORDER)
