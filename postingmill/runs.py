"""Helpers for the fetch run log. A run may be logged more than once, always as an exact duplicate."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postingmill.operators.picking import first_per_key, last_per_key
from postingmill.operators.skew import lookup
from postingmill.postings import derive_clean_fields

SUCCEEDED = "succeeded"

# Sort keys that order a search's runs from earliest to latest.
RUN_ORDER = ["started_at", "run_id"]


def successful_runs(log: DataFrame) -> DataFrame:
    """Return ``search_id``, ``run_id`` and ``started_at`` for successful runs, without deduplicating."""
    return log.filter(F.col("status") == SUCCEEDED).select(
        "search_id", "run_id", "started_at"
    )


def latest_runs(runs: DataFrame) -> DataFrame:
    """Return the latest run for each search."""
    return last_per_key(runs, ["search_id"], RUN_ORDER)


def with_search_id(records: DataFrame, log: DataFrame) -> DataFrame:
    """Add ``search_id`` from the run log, regardless of run status. Records of unlogged runs are dropped."""
    return lookup(records, log.select("run_id", "search_id").distinct(), ["run_id"])


def clean_each_run(raw: DataFrame, runs: DataFrame) -> DataFrame:
    """Deduplicate and clean the records within each run and add the run's columns. ``runs`` must be distinct."""
    postings = first_per_key(lookup(raw, runs, ["run_id"]), ["run_id", "job_id"])
    return derive_clean_fields(postings, "ingest_seq", *runs.columns)
