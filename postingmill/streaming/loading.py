"""Streaming jobs that load tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postingmill.lifecycle.presence import first_and_last_seen_aggs
from postingmill.operators.skew import lookup
from postingmill.postings import FETCH_ORDER, derive_clean_fields, filter_valid_job_ids
from postingmill.runs import SUCCEEDED
from postingmill.schemas import ARRIVAL_FIELDS, JOBS, RAW_FIELDS, TABLES, to_ddl
from postingmill.sources import landing
from postingmill.sources.stores import AppendTable, KeyedTable
from postingmill.streaming.job import FirstArrivalDedupJob, StreamJob


class FileLoader(StreamJob):
    """Appends records from landed files to a raw table, and unreadable files to ``quarantine``."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.quarantine = AppendTable(
            spark, f"{folder}/unreadable_files", to_ddl(TABLES["landed_files"])
        )
        schema = f"file_id bigint, landed_at timestamp_ntz, position int, {to_ddl(RAW_FIELDS)}"
        self.output = AppendTable(spark, f"{folder}/raw_records", schema)

    def prepare(self, files_df: DataFrame) -> DataFrame:
        return landing.parse_files(files_df)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        parsed_df = self.stage(batch_df, "parsed")
        self.quarantine.append(landing.unreadable_files(parsed_df), batch_id)
        self.output.append(
            landing.with_raw_fields(landing.explode_records(parsed_df)), batch_id
        )


class CleanPostingsJob(FirstArrivalDedupJob):
    """Deduplicates and cleans postings, then appends them to the jobs table."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.output = AppendTable(spark, f"{folder}/jobs", to_ddl(JOBS))

    def records(self, raw_df: DataFrame) -> DataFrame:
        return raw_df.select("ingest_seq", *RAW_FIELDS.names)

    def add(self, deduped_df: DataFrame, batch_id: int) -> None:
        self.output.append(derive_clean_fields(deduped_df, "ingest_seq"), batch_id)


class UpsertLatestJob(StreamJob):
    """Upserts each posting's latest values, last non-null applicant text, first/last seen times and record count."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = (
            "job_id string, title string, company string, location string, applicant_count string,"
            " first_seen timestamp_ntz, last_seen timestamp_ntz, records bigint"
        )
        self.output = KeyedTable(spark, f"{folder}/latest", schema, ["job_id"])

    def prepare(self, raw_df: DataFrame) -> DataFrame:
        recency = F.struct(*FETCH_ORDER)
        latest_df = (
            filter_valid_job_ids(raw_df)
            .groupBy("job_id")
            .agg(
                F.max_by(
                    F.struct(F.col("job_title").alias("title"), "company", "location"),
                    recency,
                ).alias("newest"),
                F.max_by(
                    "applicant_count", F.when(F.isnotnull("applicant_count"), recency)
                ).alias("applicant_count"),
                *first_and_last_seen_aggs(),
                F.count("*").alias("records"),
            )
        )
        return latest_df.select(
            "job_id",
            "newest.*",
            "applicant_count",
            "first_seen",
            "last_seen",
            "records",
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.output.update(batch_df, batch_id)


class SuccessfulRunRecordsJob(StreamJob):
    """Emits records once the run log shows that their run succeeded. Either side may arrive first.

    A stream-stream join without a watermark would keep every record in state forever and send a large run to one
    task. Here a record is buffered only until its run is logged, with any status, and is reprocessed only then.
    """

    _RECORD = [*ARRIVAL_FIELDS.names, "job_id"]
    _LOG_ENTRY = ["run_id", "search_id", "started_at", "status"]

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        run_schema = "run_id bigint, search_id bigint, started_at timestamp_ntz"
        self._runs = KeyedTable(
            spark, f"{folder}/runs", f"{run_schema}, status string", ["run_id"]
        )
        record_schema = f"{to_ddl(ARRIVAL_FIELDS)}, job_id string"
        self.waiting = KeyedTable(
            spark, f"{folder}/waiting", record_schema, ["run_id", "ingest_seq"]
        )
        output_schema = (
            f"ingest_seq bigint, {run_schema}, fetched_at timestamp_ntz, job_id string"
        )
        self.output = AppendTable(spark, f"{folder}/released", output_schema)

    def prepare(self, raw_df: DataFrame, log: DataFrame) -> DataFrame:
        return raw_df.select(*self._RECORD).unionByName(
            log.select(*self._LOG_ENTRY), allowMissingColumns=True
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        is_record = F.isnotnull("ingest_seq")
        log_entries_df = self.stage(
            batch_df.filter(~is_record).select(*self._LOG_ENTRY).distinct(), "entries"
        )
        self._runs.update(log_entries_df, batch_id)
        buffered_df = self.waiting.read(
            before=batch_id, matching=log_entries_df.select("run_id")
        ).withColumn("waited", F.lit(True))
        records_df = buffered_df.unionByName(
            batch_df.filter(is_record).select(*self._RECORD), allowMissingColumns=True
        )
        runs_df = self._runs.read(matching=records_df.select("run_id"))
        joined_df = self.stage(
            lookup(records_df, runs_df, ["run_id"], "left"), "matched"
        )
        unmatched_df = joined_df.filter(F.isnull("search_id")).select(*self._RECORD)
        self.waiting.update(unmatched_df, batch_id, removed=joined_df.filter("waited"))
        self.output.append(
            joined_df.filter(F.col("status") == SUCCEEDED).drop("status", "waited"),
            batch_id,
        )
