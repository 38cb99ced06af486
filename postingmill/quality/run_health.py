"""Reconcile the run log with the ingested records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postingmill.functions.text import null_if_empty
from postingmill.functions.times import seconds_between
from postingmill.operators.skew import lookup
from postingmill.search.selection import MAX_RESULTS


def run_health(raw_df: DataFrame, log: DataFrame, searches: DataFrame) -> DataFrame:
    """Return one row per run that was logged or produced records, showing empty, unlogged and capped runs."""
    run_counts_df = raw_df.groupBy("run_id").agg(
        F.count("*").alias("records"),
        F.count_distinct(null_if_empty("job_id")).alias("postings"),
    )
    limits_df = searches.select(
        "search_id", F.coalesce("max_results", F.lit(MAX_RESULTS)).alias("limit")
    )
    logged_runs_df = lookup(log.distinct(), limits_df, ["search_id"], "left")
    return (
        logged_runs_df.join(run_counts_df, "run_id", "full")
        .fillna(0, ["records", "postings"])
        .select(
            "run_id",
            F.isnotnull("started_at").alias("logged"),
            "search_id",
            "status",
            F.floor(seconds_between(F.col("started_at"), F.col("finished_at")))
            .cast("long")
            .alias("seconds"),
            "records",
            "postings",
            (F.col("records") >= F.col("limit")).alias("hit_limit"),
        )
    )
