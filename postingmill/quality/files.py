"""Data quality checks on landed files before loading."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postingmill.functions import json_text
from postingmill.operators.skew import with_group_aggregates
from postingmill.postings import REQUIRED_FIELDS
from postingmill.sources.landing import explode_records, parse_files
from postingmill.workspace import materialize

# Maps the first character of a value to its JSON type. Any other character indicates a number.
_JSON_TYPE_BY_FIRST_CHAR = {
    "s": "string",
    "t": "boolean",
    "f": "boolean",
    "[": "array",
    "{": "object",
}


def audit_files(files_df: DataFrame) -> DataFrame:
    """Return each file's ``status``, record count, missing required fields and any earlier file it duplicates."""
    parsed_df = parse_files(
        files_df.withColumn("digest", F.unhex(F.sha2("content", 256)))
    )
    missing_fields = F.array_except(
        F.lit(list(REQUIRED_FIELDS)),
        F.flatten(F.transform("records", F.json_object_keys)),
    )
    audit_df = materialize(
        parsed_df.select(
            "file_id",
            "digest",
            F.array_size("records").alias("records"),
            missing_fields.alias("absent"),
        )
    )
    status = (
        F.when(F.isnull("records"), "malformed")
        .when(F.col("records") == 0, "empty")
        .when(F.size("absent") > 0, "missing_fields")
        .otherwise("ok")
    )
    return with_group_aggregates(
        audit_df, ["digest"], first_id=F.min("file_id")
    ).select(
        "file_id",
        status.alias("status"),
        "records",
        F.when(status == "missing_fields", F.array_join("absent", ",")).alias(
            "missing"
        ),
        F.nullif("first_id", "file_id").alias("duplicate_of"),
    )


def profile_json_fields(files_df: DataFrame) -> DataFrame:
    """Return record and file counts and the first and last landing times per top-level key and JSON type."""
    prefixed_json = json_text.prefix_strings(F.col("record"))
    records_df = explode_records(parse_files(files_df)).withColumn(
        "entries", json_text.entries(prefixed_json)
    )
    keys = F.map_keys("entries")
    entries_df = records_df.withColumn(
        "keys", F.when(F.size(F.array_distinct(keys)) < F.size(keys), keys)
    ).select(
        "file_id",
        "landed_at",
        "keys",
        F.posexplode_outer("entries").alias("index", "key", "value"),
    )
    # "keys" is non-null only for objects with duplicate keys. Keep the last occurrence of each key.
    later_keys = F.slice("keys", F.col("index") + 2, F.array_size("keys"))
    is_last_occurrence = F.isnotnull("key") & (
        F.isnull("keys") | ~F.array_contains(later_keys, F.col("key"))
    )
    json_type = F.when(F.isnull("value"), "null")
    for first_char, type_name in _JSON_TYPE_BY_FIRST_CHAR.items():
        json_type = json_type.when(F.col("value").startswith(first_char), type_name)

    group_cols = [
        F.substr("key", F.lit(2)).alias("field"),
        json_type.otherwise("number").alias("json_type"),
    ]
    per_file_df = (
        entries_df.filter(is_last_occurrence)
        .groupBy(*group_cols, "file_id", "landed_at")
        .count()
    )
    return per_file_df.groupBy("field", "json_type").agg(
        F.sum("count").alias("records"),
        F.count("*").alias("files"),
        F.min("landed_at").alias("first_landed"),
        F.max("landed_at").alias("last_landed"),
    )
