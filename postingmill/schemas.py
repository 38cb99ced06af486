"""Schemas of the input tables. All timestamps are timezone-naive."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_TEXT = StringType()
_INT = IntegerType()
_LONG = LongType()
_FLAG, _TIME = BooleanType(), TimestampNTZType()


def _build_struct(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


# Raw posting fields, as returned by the job board.
RAW_FIELDS = _build_struct(
    job_id=_TEXT,
    job_title=_TEXT,
    company=_TEXT,
    location=_TEXT,
    work_type=_TEXT,
    posted_at=_TEXT,
    job_insights=ArrayType(_TEXT),
    applicant_count=_TEXT,
    job_url=_TEXT,
)

# Cleaned posting fields, in CSV export column order.
CLEAN_FIELDS = _build_struct(
    job_id=_TEXT,
    title=_TEXT,
    company=_TEXT,
    city=_TEXT,
    country=_TEXT,
    posted_date=_TIME,
    employment_type=_TEXT,
    is_internship=_FLAG,
    is_remote=_FLAG,
    applicant_count=_TEXT,
    url=_TEXT,
)

# Ingestion metadata: sequence number, source run and fetch time.
ARRIVAL_FIELDS = _build_struct(ingest_seq=_LONG, run_id=_LONG, fetched_at=_TIME)

RAW_POSTINGS = StructType([*ARRIVAL_FIELDS, *RAW_FIELDS])
JOBS = StructType([*CLEAN_FIELDS, ARRIVAL_FIELDS["ingest_seq"]])

TABLES = {
    "raw_postings": RAW_POSTINGS,
    "stored_jobs": JOBS,
    "landed_files": _build_struct(file_id=_LONG, landed_at=_TIME, content=_TEXT),
    "saved_searches": _build_struct(
        search_id=_LONG,
        phrases=ArrayType(_TEXT),
        location=_TEXT,
        max_age_days=_INT,
        max_results=_INT,
    ),
    "scrape_runs": _build_struct(
        run_id=_LONG, search_id=_LONG, started_at=_TIME, finished_at=_TIME, status=_TEXT
    ),
    "company_profiles": _build_struct(
        profile_seq=_LONG,
        company=_TEXT,
        fetched_at=_TIME,
        industry=_TEXT,
        employees=_INT,
        website=_TEXT,
        parent_company=_TEXT,
        headquarters=_build_struct(city=_TEXT, country=_TEXT),
    ),
    "posting_reviews": _build_struct(
        job_id=_TEXT, reviewed_at=_TIME, real_internship=_FLAG, role_family=_TEXT
    ),
}


def to_ddl(schema: StructType) -> str:
    """Convert a schema to a DDL string (``name type, ...``) so that callers can append columns."""
    return ", ".join(
        f"{field.name} {field.dataType.simpleString()}" for field in schema
    )
