"""Data quality checks for unparseable posting dates and late-arriving records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postingmill.functions.text import null_if_empty
from postingmill.functions.times import (
    SECONDS_PER_DAY,
    parse_iso,
    seconds_between,
    week_start,
)
from postingmill.operators import ordered
from postingmill.postings import filter_valid_job_ids

_DAY_FIRST_DATE = r"^ *(\d\d)\.(\d\d)\.(\d{4}) *\z"
_DAYS_AGO = r"(?i)^ *(\d{1,4}) days? ago *\z"


def recover_dates(raw_df: DataFrame) -> DataFrame:
    """Return a recovered date and its ``source`` for postings whose first record has no ISO date.

    Candidates from all of an ID's records are ranked by format: 'iso', then 'day_first' (24.11.2024), then
    'relative' ("3 days ago"). Ties go to the first ingested record. Both columns are null if no date parses.
    """
    days_ago = null_if_empty(F.regexp_extract("posted_at", _DAYS_AGO, 1)).cast("int")
    dates_by_source = {
        "iso": F.to_date(parse_iso("posted_at")),
        "day_first": F.to_date(
            parse_iso(F.regexp_replace("posted_at", _DAY_FIRST_DATE, "$3-$2-$1"))
        ),
        "relative": F.date_sub("fetched_at", days_ago),
    }
    candidates = (
        F.when(
            F.isnotnull(parsed_date),
            F.struct(F.lit(rank).alias("rank"), "ingest_seq", parsed_date.alias("day")),
        )
        for rank, parsed_date in enumerate(dates_by_source.values())
    )
    postings_df = (
        filter_valid_job_ids(raw_df)
        .withColumn("clue", F.coalesce(*candidates))
        .groupBy("job_id")
        .agg(
            F.min(F.struct("ingest_seq", "posted_at", "clue.rank")).alias("first"),
            F.min("clue").alias("best"),
        )
    )
    return postings_df.filter(~F.equal_null("first.rank", F.lit(0))).select(
        "job_id",
        "first.posted_at",
        F.col("best.day").alias("recovered_date"),
        F.get(F.lit(list(dates_by_source)), "best.rank").alias("source"),
    )


def arrival_delays(raw_df: DataFrame) -> DataFrame:
    """Count records by fetch week and ``days_late``, to show when a week's metrics are final.

    Lateness is measured in whole days behind the high-water mark of ``fetched_at`` over earlier arrivals.
    """
    fetched_at = F.col("fetched_at")
    arrivals_df = raw_df.select("ingest_seq", fetched_at)
    arrivals_df = ordered.with_window_measures(
        arrivals_df, [], ["ingest_seq"], clock=ordered.max_before(fetched_at)
    )
    days_late = F.floor(
        seconds_between(fetched_at, F.greatest("clock", fetched_at)) / SECONDS_PER_DAY
    )
    group_cols = [
        week_start(fetched_at).alias("week"),
        days_late.cast("int").alias("days_late"),
    ]
    return arrivals_df.groupBy(*group_cols).agg(F.count("*").alias("records"))
