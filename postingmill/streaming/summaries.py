"""Streaming jobs that maintain summary tables incrementally by applying each batch's additions and retractions."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postingmill.functions.times import (
    days,
    epoch_micros,
    max_subquery,
    parse_iso,
    seconds_between,
    week_start,
)
from postingmill.lifecycle.presence import first_and_last_seen_aggs
from postingmill.market.counts import country_totals
from postingmill.market.trends import daily_posts
from postingmill.postings import (
    FETCH_ORDER,
    derive_clean_fields,
    filter_valid_job_ids,
    get_latest_records,
)
from postingmill.sources.stores import KeyedTable, SnapshotTable
from postingmill.streaming.job import FirstArrivalDedupJob, StreamJob

# A posting is considered closed once it has not been seen for two weekly runs.
CLOSED_AFTER_DAYS = 14

BURST_GAP_SECONDS = 30 * 60
MIN_BURST_POSTINGS = 3


class PostingTrends(FirstArrivalDedupJob):
    """Counts each posting once, on the posting date of its first record, however late that record arrives."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.output = SnapshotTable(
            spark, f"{folder}/daily_posts", "date date, posts bigint"
        )

    def records(self, raw_df: DataFrame) -> DataFrame:
        return raw_df.select(
            "job_id", "ingest_seq", parse_iso("posted_at").alias("posted_date")
        )

    def add(self, deduped_df: DataFrame, batch_id: int) -> None:
        counts_df = self.output.read(before=batch_id).unionByName(
            daily_posts(deduped_df)
        )
        self.output.replace(
            counts_df.groupBy("date").agg(F.sum("posts").alias("posts")), batch_id
        )


class CountryBreakdown(StreamJob):
    """Counts postings by country using their latest record, adjusting the counts when country or flags change."""

    _PLACEMENT = ["country", "is_internship", "is_remote", *FETCH_ORDER]
    _COUNTS = ["job_count", "internships", "remote_jobs"]

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        state_schema = (
            "job_id string, country string, is_internship boolean, is_remote boolean,"
            " fetched_at timestamp_ntz, ingest_seq bigint"
        )
        self._placements = KeyedTable(
            spark, f"{folder}/placements", state_schema, ["job_id"]
        )
        output_schema = (
            "country string, job_count bigint, internships bigint, remote_jobs bigint"
        )
        self.output = SnapshotTable(spark, f"{folder}/countries", output_schema)

    def prepare(self, raw_df: DataFrame) -> DataFrame:
        return derive_clean_fields(filter_valid_job_ids(raw_df), *FETCH_ORDER).select(
            "job_id", *self._PLACEMENT
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        state_df = self._placements.read(
            before=batch_id, matching=batch_df.select("job_id")
        )
        state_df = state_df.select("job_id", F.struct(*self._PLACEMENT).alias("old"))
        is_newer = F.struct(*FETCH_ORDER) > F.struct("old.fetched_at", "old.ingest_seq")
        changes_df = (
            get_latest_records(batch_df)
            .join(state_df, "job_id", "left")
            .filter(F.isnull("old") | is_newer)
        )
        changes_df = self.stage(changes_df, "moves")
        self._placements.update(changes_df.drop("old"), batch_id)

        retractions_df = country_totals(
            changes_df.filter(F.isnotnull("old")).select("old.*")
        )
        retractions_df = retractions_df.withColumns(
            {name: -F.col(name) for name in self._COUNTS}
        )
        counts_df = (
            self.output.read(before=batch_id)
            .unionByName(country_totals(changes_df))
            .unionByName(retractions_df)
        )
        totals_df = counts_df.groupBy("country").agg(
            *(F.sum(name).alias(name) for name in self._COUNTS)
        )
        self.output.replace(totals_df.filter("job_count > 0"), batch_id)


class ClosedPostings(StreamJob):
    """Tracks postings not seen for two weeks of event time (fetch time). A posting reopens if it is seen again.

    Each batch reads only the open postings and its own records, never the ever-growing set of closed postings.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        state_schema = (
            "job_id string, first_seen timestamp_ntz, last_seen timestamp_ntz"
        )
        self._open = SnapshotTable(spark, f"{folder}/open", state_schema)
        self.output = KeyedTable(
            spark,
            f"{folder}/closed",
            f"{state_schema}, closed_at timestamp_ntz",
            ["job_id"],
        )

    def prepare(self, raw_df: DataFrame) -> DataFrame:
        # Records without a job id never become closed postings, but they still advance event time.
        return raw_df.groupBy(F.coalesce("job_id", F.lit("")).alias("job_id")).agg(
            *first_and_last_seen_aggs()
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        seen_df = self.stage(batch_df, "sighted")
        previously_open_df = self._open.read(before=batch_id)
        cutoff = max_subquery(
            previously_open_df.unionByName(seen_df), "last_seen"
        ) - days(CLOSED_AFTER_DAYS)
        is_expired = F.col("last_seen") < cutoff
        candidates_df = previously_open_df.join(
            seen_df, "job_id", "left_anti"
        ).unionByName(seen_df)
        self._open.replace(candidates_df.filter(~is_expired), batch_id)

        closed_at = F.col("last_seen") + days(CLOSED_AFTER_DAYS)
        closed_df = (
            filter_valid_job_ids(candidates_df)
            .filter(is_expired)
            .withColumn("closed_at", closed_at)
        )
        maybe_reopened_df = seen_df.filter(~is_expired & (F.col("first_seen") < cutoff))
        self.output.update(closed_df, batch_id, removed=maybe_reopened_df)


class HiringBursts(FirstArrivalDedupJob):
    """Sessionizes each company's postings, allowing a gap of at most 30 minutes between them.

    Sessions too small to count as bursts are also stored, since a late-arriving posting may extend or merge them.
    Sessions are keyed by week, so a batch reads only the weeks it updates, and the few sessions near a week
    boundary are merged on read. Postings are pre-aggregated to one interval per half hour, which bounds the
    window partition size for the largest company.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = "week date, company string, burst_start timestamp_ntz, burst_end timestamp_ntz, postings bigint"
        self.output = KeyedTable(
            spark, f"{folder}/bursts", schema, ["week", "company", "burst_start"]
        )

    def read(self) -> DataFrame:
        sessions_df = self.output.read().drop("week")
        gap = F.make_dt_interval(secs=F.lit(BURST_GAP_SECONDS))
        near_week_boundary = week_start(F.col("burst_start") - gap) != week_start(
            F.col("burst_end") + gap
        )
        merged_df = _merge_sessions(
            _with_session_start(sessions_df.filter(near_week_boundary), "company"),
            "company",
        )
        return (
            sessions_df.filter(~near_week_boundary)
            .unionByName(merged_df)
            .filter(F.col("postings") >= MIN_BURST_POSTINGS)
        )

    def records(self, raw_df: DataFrame) -> DataFrame:
        return filter_valid_job_ids(raw_df).select(
            "job_id", "ingest_seq", "company", parse_iso("posted_at").alias("posted")
        )

    def add(self, deduped_df: DataFrame, batch_id: int) -> None:
        micros = epoch_micros(F.col("posted"))
        group_cols = ["week", "company"]
        half_hour = (micros - F.pmod(micros, BURST_GAP_SECONDS * 1_000_000)).alias(
            "half_hour"
        )
        interval_aggs = (
            F.min("posted").alias("burst_start"),
            F.max("posted").alias("burst_end"),
            F.count("*").alias("postings"),
        )
        new_intervals_df = (
            deduped_df.dropna()
            .withColumn("week", week_start("posted"))
            .groupBy(*group_cols, half_hour)
            .agg(*interval_aggs)
        )
        new_intervals_df = self.stage(new_intervals_df.drop("half_hour"), "found")
        stored_df = self.output.read(
            before=batch_id, matching=new_intervals_df.select(*group_cols)
        )
        intervals_df = _with_session_start(
            new_intervals_df.unionByName(stored_df), *group_cols
        )
        superseded_keys_df = (
            intervals_df.filter("burst_start != opening")
            .select(*self.output.keys)
            .distinct()
        )
        self.output.update(
            _merge_sessions(intervals_df, *group_cols),
            batch_id,
            removed=superseded_keys_df,
        )


def _with_session_start(intervals_df: DataFrame, *group_cols: str) -> DataFrame:
    """Add ``opening``, the start time of the session that each interval belongs to."""
    window = Window.partitionBy(*group_cols).orderBy("burst_start")
    max_previous_end = F.max("burst_end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = F.coalesce(
        seconds_between(max_previous_end, F.col("burst_start")) > BURST_GAP_SECONDS,
        F.lit(True),
    )
    intervals_df = intervals_df.withColumn(
        "opening", F.when(is_new_session, F.col("burst_start"))
    )
    return intervals_df.withColumn("opening", F.max("opening").over(window))


def _merge_sessions(intervals_df: DataFrame, *group_cols: str) -> DataFrame:
    sessions = intervals_df.groupBy(*group_cols, F.col("opening").alias("burst_start"))
    return sessions.agg(
        F.max("burst_end").alias("burst_end"), F.sum("postings").alias("postings")
    )
