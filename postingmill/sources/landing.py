"""Landing zone ingestion. Each fetch writes one JSON array of postings; a failed one may leave a corrupt file."""

import json
from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postingmill.functions.json_text import quote_floats, unquote_floats
from postingmill.operators import ordered
from postingmill.operators.broadcasting import broadcast_if_small
from postingmill.schemas import RAW_FIELDS, TABLES
from postingmill.workspace import materialize

STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)

# A file ID is the landing time in epoch milliseconds, followed by this many low-order bits to break ties.
_TIE_BREAKER_BITS = 21


def read_landing_folder(spark: SparkSession, path: str) -> DataFrame:
    """Read a directory of UTF-8 JSON files as a ``landed_files`` table. IDs increase by landing time, then path."""
    files = spark.read.format("binaryFile").schema(_BINARY_FILE_SCHEMA).load(path)
    metadata = files.select("modificationTime", "path")
    ties = materialize(
        ordered.with_window_measures(
            metadata, ["modificationTime"], ["path"], tie=ordered.count_before()
        ).filter("tie > 0")
    )
    ranked = files.join(broadcast_if_small(ties.select("path", "tie")), "path", "left")
    return _as_landed_files(ranked, F.coalesce("tie", F.lit(0)))


def stream_landing_folder(spark: SparkSession, path: str) -> DataFrame:
    """Stream a directory as ``landed_files``. Timestamp ties can span micro-batches, so a path hash breaks them."""
    files = spark.readStream.format("binaryFile").schema(_BINARY_FILE_SCHEMA).load(path)
    return _as_landed_files(
        files, F.pmod(F.xxhash64("path"), F.lit(2**_TIE_BREAKER_BITS))
    )


def records_to_landed_files(
    spark: SparkSession, records: Sequence[Mapping], landed_at: datetime
) -> DataFrame:
    """Convert the in-memory records of one fetch to a single-row ``landed_files`` table."""
    return spark.createDataFrame(
        [(0, landed_at, json.dumps(records))], TABLES["landed_files"]
    )


def _as_landed_files(files: DataFrame, tie_breaker: Column) -> DataFrame:
    file_id = F.unix_millis("modificationTime") * 2**_TIE_BREAKER_BITS + tie_breaker
    landed_at = F.col("modificationTime").cast("timestamp_ntz")
    return files.select(
        file_id.alias("file_id"),
        landed_at.alias("landed_at"),
        F.col("content").cast("string"),
    )


def split_records(content: Column) -> Column:
    """Split ``content`` into compact JSON strings, or return null if it is not one complete array of objects.

    Numeric literals keep their original formatting.
    """
    # Spark's parser ignores trailing content after a complete value. Append a sentinel that the content
    # cannot predict to verify that the input ends exactly where its array does.
    sentinel = F.xxhash64(content).cast("string")
    wrapped_json = F.concat(
        F.lit("["),
        quote_floats(content, sentinel),
        F.lit(',["'),
        sentinel,
        F.lit('"]]'),
    )
    has_only_objects = F.forall(
        F.from_json(content, "array<struct<>>", STRICT_JSON_OPTIONS), F.isnotnull
    )

    def extract_if_valid(parsed: Column) -> Column:
        is_complete = (F.size(parsed.parts) == 2) & (
            F.get(parsed.parts, 1) == F.array(parsed.marker)
        )
        records = F.transform(
            F.get(parsed.parts, 0), lambda record: unquote_floats(record, parsed.marker)
        )
        return F.when(
            is_complete & F.is_valid_utf8(content) & has_only_objects, records
        )

    # Wrap in a single-element array so Spark parses and hashes once rather than once per reference.
    parts = F.from_json(wrapped_json, "array<array<string>>", STRICT_JSON_OPTIONS)
    return F.transform(
        F.array(F.struct(parts.alias("parts"), sentinel.alias("marker"))),
        extract_if_valid,
    )[0]


def parse_files(files: DataFrame) -> DataFrame:
    """Parse each file's ``content`` into ``records``, retaining ``content`` only when parsing fails."""
    parsed = files.withColumn("records", split_records(F.col("content")))
    return parsed.withColumn("content", F.when(F.isnull("records"), F.col("content")))


def unreadable_files(parsed: DataFrame) -> DataFrame:
    """Return the files that :func:`parse_files` failed to parse, with their original content."""
    return parsed.filter(F.isnull("records")).drop("records")


def explode_records(parsed: DataFrame) -> DataFrame:
    """Return one row per object, with the file's columns, its 0-based ``position`` and its JSON ``record``."""
    file_columns = [
        name for name in parsed.columns if name not in ("content", "records")
    ]
    # An inner explode would make the optimizer add a filter that parses each file again.
    exploded = parsed.select(
        *file_columns, F.posexplode_outer("records").alias("position", "record")
    )
    return exploded.filter(F.isnotnull("position"))


def with_raw_fields(records: DataFrame) -> DataFrame:
    """Replace ``record`` with its raw fields. Numbers become strings; non-array ``job_insights`` becomes null."""
    passthrough_columns = [name for name in records.columns if name != "record"]
    tag = F.col("_tag")
    tagged = records.withColumn("_tag", F.xxhash64("record").cast("string"))
    parsed = F.from_json(quote_floats(F.col("record"), tag), RAW_FIELDS)
    flattened = tagged.select(*passthrough_columns, tag, F.inline(F.array(parsed)))
    unquoted = {
        name: unquote_floats(F.col(name), tag)
        for name in RAW_FIELDS.names
        if name != "job_insights"
    }
    unquoted["job_insights"] = F.transform(
        "job_insights", lambda insight: unquote_floats(insight, tag)
    )
    return flattened.withColumns(unquoted).drop("_tag")
