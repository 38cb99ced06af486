"""CSV export of cleaned jobs: UTF-8, a header per file, minimal quoting, embedded quotes escaped by doubling."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postingmill.functions.times import format_timestamp
from postingmill.schemas import CLEAN_FIELDS
from postingmill.sources.folders import get_overwrite_writer

# Override Spark's defaults, which trim whitespace and escape quotes with a backslash.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_jobs_csv(
    jobs: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> None:
    """Overwrite the CSV export. Booleans are written as True or False; nulls and empty strings as empty fields.

    With ``partition_by``, each partition is written as a separate export in a ``column=value`` subdirectory.
    """
    formatted = {
        flag: F.when(F.col(flag), "True").otherwise("False")
        for flag in ("is_internship", "is_remote")
    }
    formatted["posted_date"] = format_timestamp(F.col("posted_date"))
    export = jobs.withColumns(formatted).select(*partition_by, *CLEAN_FIELDS.names)
    get_overwrite_writer(export, path).partitionBy(*partition_by).save(
        format="csv", emptyValue="", **_CSV_OPTIONS
    )


def read_jobs_csv(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Read one or more CSV exports with all columns as strings. Empty fields become null."""
    schema = ", ".join(f"{name} string" for name in CLEAN_FIELDS.names)
    return spark.read.schema(schema).options(**_CSV_OPTIONS, multiLine=True).csv(path)
