"""Raw data backup in JSON Lines format. Each line holds the ingestion metadata and a nested ``record``.

Nesting prevents record fields, including unknown ones, from colliding with the metadata columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from postingmill.schemas import ARRIVAL_FIELDS, RAW_FIELDS
from postingmill.sources.folders import Folder, get_overwrite_writer

_BACKUP_SCHEMA = StructType([*ARRIVAL_FIELDS, StructField("record", RAW_FIELDS)])
_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}

# A completed backup has a marker file named with this prefix followed by the record count.
_COMPLETION_MARKER_PREFIX = "_COMPLETE-"


def backup_postings(raw: DataFrame, path: str) -> None:
    """Overwrite the backup with a DataFrame of raw postings, preserving all columns."""
    metadata_columns = [name for name in raw.columns if name in ARRIVAL_FIELDS.names]
    record = F.struct(
        *(raw[f"`{name}`"] for name in raw.columns if name not in metadata_columns)
    )
    get_overwrite_writer(
        raw.select(*metadata_columns, record.alias("record")), path
    ).save(format="json", **_JSON_OPTIONS)
    _mark_complete(raw.sparkSession, path)


def backup_json_records(records: DataFrame, path: str) -> None:
    """Overwrite the backup with rows whose ``record`` is already a JSON string, preserving unknown fields."""
    metadata_json = F.to_json(
        F.struct(*(name for name in records.columns if name != "record")), _JSON_OPTIONS
    )
    line = F.concat(
        F.lit('{"record":'), "record", F.lit(","), F.substr(metadata_json, F.lit(2))
    )
    get_overwrite_writer(records.select(line), path).save(format="text")
    _mark_complete(records.sparkSession, path)


def read_backup(spark: SparkSession, path: str) -> DataFrame:
    """Read the backup as a DataFrame of raw postings.

    Fails fast if the completion marker is missing or the record count does not match it. Corrupt lines are
    detected lazily and fail the Spark job that reads them.
    """
    markers = Folder(spark, path).names(f"{_COMPLETION_MARKER_PREFIX}*")
    if not markers:
        raise FileNotFoundError(f"There is no complete backup in {path}.")
    expected_count = int(markers[0].removeprefix(_COMPLETION_MARKER_PREFIX))
    actual_count = _count_lines(spark, path)
    if actual_count != expected_count:
        raise ValueError(
            f"The backup in {path} is damaged: it has {actual_count} of {expected_count} records."
        )
    df = spark.read.schema(_BACKUP_SCHEMA).options(**_JSON_OPTIONS).json(path)
    assertion = F.assert_true(
        F.isnotnull("ingest_seq"),
        f"The backup in {path} is damaged: a line is unreadable.",
    )
    return df.filter(F.isnull(assertion)).select(*ARRIVAL_FIELDS.names, "record.*")


def _mark_complete(spark: SparkSession, path: str) -> None:
    Folder(spark, path).add_marker(
        f"{_COMPLETION_MARKER_PREFIX}{_count_lines(spark, path)}"
    )


def _count_lines(spark: SparkSession, path: str) -> int:
    return spark.read.text(path).filter(F.col("value").startswith("{")).count()
