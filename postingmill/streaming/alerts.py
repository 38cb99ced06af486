"""Streaming jobs that append alerts to an outbox table. Files must arrive in ``ingest_seq`` order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postingmill.functions.fields import LOW_COMPETITION_LIMIT
from postingmill.functions.text import is_filled
from postingmill.lifecycle.competition import get_records_with_applicants
from postingmill.operators import ordered
from postingmill.operators.broadcasting import (
    fits_broadcast,
    disable_broadcast,
    estimate_size_bytes,
)
from postingmill.operators.skew import estimate_salt_buckets, lookup, salted_join
from postingmill.postings import FETCH_ORDER, filter_valid_job_ids, get_latest_records
from postingmill.sources.stores import AppendTable, KeyedTable
from postingmill.streaming.job import FirstArrivalDedupJob, StreamJob
from postingmill.workspace import materialize

# Per-row broadcast overhead is several times the size of a run's two ids, so pack about this many runs per row.
_RUNS_PER_BUNDLE = 16


class SearchAlerts(FirstArrivalDedupJob):
    """Alerts each saved search once per posting that its runs fetch and whose title contains one of its phrases.

    ``log`` and ``searches`` are static tables. If they are too large to broadcast, records are shuffled by run.
    A stream cannot be sampled, so skewed runs that need salting are detected in ``arrived``, a static view of the
    records received so far. It never affects the result, and without it no run is salted.
    """

    keys = ("search_id", "job_id")

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        log: DataFrame,
        searches: DataFrame,
        arrived: DataFrame | None = None,
    ):
        super().__init__(spark, folder)
        self._runs = log.select("run_id", "search_id")
        self._phrases = searches.select(
            "search_id", F.filter("phrases", is_filled).alias("phrases")
        )
        self._arrived = arrived
        schema = (
            "search_id bigint, job_id string, ingest_seq bigint, fetched_at timestamp_ntz,"
            " phrase string, job_title string, job_url string"
        )
        self.output = AppendTable(spark, f"{folder}/outbox", schema)

    def records(self, raw_df: DataFrame) -> DataFrame:
        records_df = filter_valid_job_ids(raw_df).select(
            "run_id", "job_id", "ingest_seq", "fetched_at", "job_title", "job_url"
        )
        joined_df = self._with_phrases(records_df).withColumn(
            "lowered", F.lower("job_title")
        )
        matched_phrases = F.filter(
            "phrases", lambda phrase: F.col("lowered").contains(F.lower(phrase))
        )
        return joined_df.withColumn(
            "phrase", F.explode(F.slice(matched_phrases, 1, 1))
        ).drop("run_id", "phrases", "lowered")

    def add(self, deduped_df: DataFrame, number: int) -> None:
        self.output.append(deduped_df, number)

    def _with_phrases(self, records_df: DataFrame) -> DataFrame:
        """Add ``search_id`` and ``phrases`` to each record, dropping records with an unknown run or search."""
        runs_df, phrases_df = self._runs, self._phrases
        bundle_key = F.pmod(
            F.xxhash64("run_id"), F.lit(runs_df.count() // _RUNS_PER_BUNDLE + 1)
        ).alias("bundle")
        bundles_df = materialize(
            runs_df.groupBy(bundle_key).agg(
                F.collect_set(F.struct(*runs_df.columns)).alias("runs")
            )
        )
        if all(
            fits_broadcast(self.spark, df.agg(estimate_size_bytes(df)).first()[0])
            for df in (phrases_df, bundles_df)
        ):
            joined_df = records_df.select("*", bundle_key).join(
                F.broadcast(bundles_df), "bundle"
            )
            matched_df = joined_df.withColumn("run", F.explode("runs")).filter(
                "run.run_id = run_id"
            )
            return matched_df.select(*records_df.columns, "run.search_id").join(
                F.broadcast(phrases_df), "search_id"
            )
        run_phrases_df = materialize(
            lookup(runs_df.distinct(), disable_broadcast(phrases_df), ["search_id"])
        )
        salt_buckets = (
            None
            if self._arrived is None
            else estimate_salt_buckets(self._arrived, ["run_id"])
        )
        return salted_join(
            records_df, disable_broadcast(run_phrases_df), ["run_id"], salt_buckets
        )


class CompetitionAlerts(StreamJob):
    """Emits an alert each time a posting's applicant count rises above the low-competition threshold.

    A count fetched before the last accepted one is ignored. The last accepted count is therefore always the
    latest so far, which a running maximum finds without processing all of a job id's records in one task.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        max_applicants: int = LOW_COMPETITION_LIMIT,
    ):
        super().__init__(spark, folder)
        self.max_applicants = max_applicants
        record_schema = "ingest_seq bigint, job_id string, fetched_at timestamp_ntz"
        self._accepted = KeyedTable(
            spark, f"{folder}/accepted", f"{record_schema}, applicants int", ["job_id"]
        )
        self.output = AppendTable(
            spark,
            f"{folder}/outbox",
            f"{record_schema}, previous_applicants int, applicants int",
        )

    def prepare(self, raw_df: DataFrame) -> DataFrame:
        return get_records_with_applicants(raw_df).select(
            "ingest_seq", "job_id", "fetched_at", "applicants"
        )

    def apply(self, batch_df: DataFrame, number: int) -> None:
        state_df = self._accepted.read(
            before=number, matching=batch_df.select("job_id")
        )
        counts_df = batch_df.withColumn("is_new", F.lit(True)).unionByName(
            state_df.withColumn("is_new", F.lit(False))
        )
        counts_df = self.stage(counts_df, "counts")
        self._accepted.update(get_latest_records(counts_df.drop("is_new")), number)

        last_accepted = ordered.max_before(F.struct(*FETCH_ORDER, "applicants"))
        accepted_df = (
            ordered.with_window_measures(
                counts_df, ["job_id"], ["is_new", "ingest_seq"], previous=last_accepted
            )
            .filter(F.col("fetched_at") >= F.col("previous.fetched_at"))
            .select(
                *batch_df.columns,
                F.col("previous.applicants").alias("previous_applicants"),
            )
        )
        crosses_threshold = (F.col("previous_applicants") <= self.max_applicants) & (
            F.col("applicants") > self.max_applicants
        )
        self.output.append(accepted_df.filter(crosses_threshold), number)
