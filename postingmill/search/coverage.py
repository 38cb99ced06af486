"""Search coverage metrics from fetched records: run-over-run changes, discovery lag and search overlap."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postingmill import runs
from postingmill.functions.times import parse_iso, seconds_between
from postingmill.operators import ordered
from postingmill.operators.overlap import find_overlapping_sets
from postingmill.operators.quantiles import exact_quantiles
from postingmill.operators.skew import lookup
from postingmill.postings import FETCH_ORDER, filter_valid_job_ids


def run_changes(raw: DataFrame, log: DataFrame) -> DataFrame:
    """Diff each successful run against its search's previous one and return the 'new' and 'gone' postings.

    Each record is used in two comparisons: one for its own run and one for the next run. A posting counts
    as changed if it appears on only one side of a comparison.
    """
    adjacent_runs = ordered.with_window_measures(
        runs.successful_runs(log).distinct(),
        ["search_id"],
        runs.RUN_ORDER,
        before=ordered.last_before(F.col("run_id")),
        after=ordered.next_value(F.col("run_id")),
    )
    records = lookup(
        filter_valid_job_ids(raw).select("run_id", "job_id", "job_title", "ingest_seq"),
        adjacent_runs,
        ["run_id"],
    )
    comparisons = F.stack(
        F.lit(2), "run_id", "before", F.lit("new"), "after", "run_id", F.lit("gone")
    )
    return (
        records.select(
            "search_id",
            "job_id",
            "job_title",
            "ingest_seq",
            comparisons.alias("run_id", "previous_run_id", "side"),
        )
        .dropna(subset=["run_id", "previous_run_id"])
        .groupBy("search_id", "run_id", "previous_run_id", "job_id")
        .agg(
            F.when(F.min("side") == F.max("side"), F.min("side")).alias("change"),
            F.min_by("job_title", "ingest_seq").alias("job_title"),
        )
        .filter(F.isnotnull("change"))
    )


def discovery_lag(raw: DataFrame, log: DataFrame) -> DataFrame:
    """Compute the exact median and 90th percentile of posting age at first fetch, per search."""
    records = runs.with_search_id(
        filter_valid_job_ids(raw).select("run_id", "job_id", *FETCH_ORDER, "posted_at"),
        log,
    )
    first_seen = records.groupBy("search_id", "job_id").agg(
        F.min(F.struct(*FETCH_ORDER, "posted_at")).alias("first")
    )
    lag = F.floor(
        seconds_between(parse_iso("first.posted_at"), F.col("first.fetched_at"))
    ).cast("long")
    lags = first_seen.select("search_id", lag.alias("lag")).filter("lag >= 0")
    quantiles = exact_quantiles(
        lags,
        ["search_id"],
        "lag",
        median_seconds=Fraction(1, 2),
        p90_seconds=Fraction(9, 10),
    )
    return quantiles.withColumnRenamed("size", "postings")


def search_overlap(
    raw: DataFrame, log: DataFrame, min_jaccard: Fraction = Fraction(1, 10)
) -> DataFrame:
    """Return pairs of searches whose fetched postings have a Jaccard similarity of at least ``min_jaccard``."""
    pairs = find_overlapping_sets(_fetched_by_search(raw, log), min_jaccard)
    sides = [
        F.struct(F.col(side).alias("id"), F.col(f"{side}_size").alias("size"))
        for side in ("small", "large")
    ]
    a, b = F.least(*sides), F.greatest(*sides)
    return pairs.select(
        a["id"].alias("search_a"),
        b["id"].alias("search_b"),
        a["size"].alias("postings_a"),
        b["size"].alias("postings_b"),
        "shared",
        (
            F.col("shared")
            / (F.col("small_size") + F.col("large_size") - F.col("shared"))
        ).alias("jaccard"),
    )


def count_exclusive_postings(raw: DataFrame, log: DataFrame) -> DataFrame:
    """Count each search's postings and those unique to it, which would be lost if it were cancelled."""
    fetched = _fetched_by_search(raw, log)
    search_counts = fetched.groupBy("job_id").agg(
        F.min("search_id").alias("search_id"), F.count("*").alias("searches")
    )
    exclusive_counts = (
        search_counts.filter("searches = 1")
        .groupBy("search_id")
        .agg(F.count("*").alias("exclusive"))
    )
    totals = fetched.groupBy("search_id").agg(F.count("*").alias("postings"))
    share = F.col("exclusive") / F.col("postings")
    return (
        totals.join(exclusive_counts, "search_id", "left")
        .fillna(0)
        .withColumn("exclusive_share", share)
    )


def _fetched_by_search(raw: DataFrame, log: DataFrame) -> DataFrame:
    # Keep ingest_seq to distinguish duplicate records, so the join can distribute them across partitions.
    records = runs.with_search_id(
        filter_valid_job_ids(raw).select("run_id", "job_id", "ingest_seq"), log
    )
    return records.select("search_id", "job_id").distinct()
