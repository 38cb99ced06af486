"""Validation, profiling and duplicate conflict detection for raw records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postingmill.functions.text import is_filled
from postingmill.functions.times import parse_iso, week_start
from postingmill.operators import ordered
from postingmill.operators.skew import lookup
from postingmill.postings import filter_valid_job_ids
from postingmill.schemas import RAW_FIELDS, to_ddl
from postingmill.sources.folders import get_overwrite_writer

TEXT_FIELDS = [name for name in RAW_FIELDS.names if name != "job_insights"]


def with_rule_violations(raw_df: DataFrame) -> DataFrame:
    """Add ``reasons``, a comma-separated list of the rules a record violates (empty for valid records)."""
    key_cols = ["run_id", "job_id"]
    duplicates_df = (
        filter_valid_job_ids(raw_df)
        .groupBy(*key_cols)
        .agg(F.min("ingest_seq").alias("first_in_run"), F.count("*").alias("copies"))
        .filter("copies > 1")
    )
    rules = {
        "missing_id": ~is_filled("job_id"),
        "repeated_id": F.col("ingest_seq") > F.col("first_in_run"),
        "missing_title": ~is_filled("job_title"),
        "bad_date": F.isnotnull("posted_at") & F.isnull(parse_iso("posted_at")),
        "bad_applicants": ~F.col("applicant_count").rlike("[0-9]"),
    }
    reasons = F.concat_ws(
        ",", *(F.when(is_violated, name) for name, is_violated in rules.items())
    )
    return lookup(raw_df, duplicates_df, key_cols, "left").select(
        *raw_df.columns, reasons.alias("reasons")
    )


def validate(raw_df: DataFrame, path: str) -> tuple[DataFrame, DataFrame]:
    """Overwrite ``path`` with the accepted and quarantined records, and return both as stored.

    A single write creates the ``verdict=accepted`` and ``verdict=quarantined`` partitions, so they always reconcile.
    """
    validated_df = with_rule_violations(raw_df)
    validated_df = validated_df.withColumn(
        "verdict", F.when(F.col("reasons") == "", "accepted").otherwise("quarantined")
    )
    get_overwrite_writer(validated_df, path).save(
        format="parquet", partitionBy="verdict"
    )
    stored_df = raw_df.sparkSession.read.schema(to_ddl(validated_df.schema)).parquet(
        path
    )
    accepted_df = stored_df.filter("verdict = 'accepted'").select(*raw_df.columns)
    return accepted_df, stored_df.filter("verdict = 'quarantined'").drop("verdict")


def profile_text_fields(raw_df: DataFrame) -> DataFrame:
    """Compute null, empty and distinct counts and the maximum length per fetch week and text field."""
    unpivoted_df = raw_df.withColumn("week", week_start("fetched_at")).unpivot(
        "week", TEXT_FIELDS, "field", "value"
    )
    count, value = F.col("count"), F.col("value")
    return (
        unpivoted_df.groupBy("week", "field", "value")
        .count()
        .groupBy("week", "field")
        .agg(
            F.sum(count).alias("records"),
            F.sum(F.when(value.isNull(), count).otherwise(0)).alias("null_count"),
            F.sum(F.when(value == "", count).otherwise(0)).alias("empty_count"),
            F.count(value).alias("distinct_values"),
            F.max(F.length(value)).alias("max_length"),
        )
    )


def find_duplicate_conflicts(raw_df: DataFrame) -> DataFrame:
    """Count duplicates that differ from the retained record per ID and field, with the last conflicting value."""
    compare_cols = [name for name in TEXT_FIELDS if name != "job_id"]
    current, retained = F.col("own"), F.col("kept")
    records_df = raw_df.select(
        "job_id", "ingest_seq", F.struct(*compare_cols).alias("own")
    )
    comparisons = [
        column
        for name in compare_cols
        for column in (F.lit(name), retained[name], current[name])
    ]
    unpivot_expr = F.stack(F.lit(len(compare_cols)), *comparisons).alias(
        "field", "kept_value", "value"
    )
    return (
        ordered.with_window_measures(
            records_df, ["job_id"], ["ingest_seq"], kept=ordered.first_before(current)
        )
        .filter(retained != current)
        .select("job_id", "ingest_seq", unpivot_expr)
        .filter(~F.equal_null("value", "kept_value"))
        .groupBy("job_id", "field", "kept_value")
        .agg(
            F.count("*").alias("differing_records"),
            F.max_by("value", "ingest_seq").alias("last_other_value"),
        )
    )
