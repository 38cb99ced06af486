"""The jobs table and its write operations: replace, merge and expire."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from postingmill import postings
from postingmill.functions.text import is_filled
from postingmill.functions.times import days, max_subquery
from postingmill.operators.skew import broadcast_or_lookup
from postingmill.schemas import JOBS, RAW_POSTINGS, to_ddl
from postingmill.sources.folders import Folder
from postingmill.sources.names import TableName
from postingmill.sources.stores import AppendTable, SnapshotTable
from postingmill.workspace import materialize

RETENTION_DAYS = 30


class JobsTable:
    """The jobs table under ``path``, with its archive and rejected records.

    Each write is atomic and idempotent. If ``name`` is given, a catalog table is kept pointing at the current
    snapshot, replacing any existing table of that name with a different type or schema.
    """

    def __init__(self, spark: SparkSession, path: str, name: str | None = None):
        self._name = name and TableName(spark, name)
        self._before_first_load = Folder(spark, f"{path}/defined")
        self._live = SnapshotTable(
            spark,
            f"{path}/live",
            f"{to_ddl(JOBS)}, fetched_at timestamp_ntz, action string",
        )
        self.archive = AppendTable(spark, f"{path}/archive", to_ddl(JOBS))
        self.without_id = AppendTable(spark, f"{path}/without_id", to_ddl(RAW_POSTINGS))
        # The catalog entry may be missing in a new session, or stale after an interrupted write.
        self._point_name_at_contents()

    def define(self, schema: StructType = JOBS) -> None:
        """Register an empty catalog table so it can be queried before the first load. No-op if it already exists."""
        if not self._name:
            raise ValueError("Only a table with a name can be defined.")
        self._before_first_load.create()
        self._name.define(schema, self._before_first_load.full_path())

    def exists(self) -> bool:
        """Return whether the table has ever been loaded."""
        return bool(self._live.commits())

    def read(self) -> DataFrame:
        """Return the current postings."""
        return self._live.read().select(*JOBS.names)

    def read_with_actions(self) -> DataFrame:
        """Return the current postings, marked 'kept', 'updated' or 'inserted' since the last full refresh."""
        return self._live.read().select(*JOBS.names, "action")

    def replace(self, jobs_df: DataFrame) -> None:
        """Overwrite the table with the given cleaned postings."""
        null_fetched_at = F.lit(None).cast("timestamp_ntz").alias("fetched_at")
        self._publish(
            jobs_df.select(*JOBS.names, null_fetched_at, F.lit("kept").alias("action"))
        )

    def merge(self, raw_df: DataFrame) -> None:
        """Upsert the latest record per ``job_id``. Records without an ID are quarantined.

        Each row stores its fetch time, so batches can be merged in any order.
        """
        rejected_df = raw_df.filter(~is_filled("job_id")).join(
            self.without_id.read(), postings.FETCH_ORDER, "left_anti"
        )
        self.without_id.append(rejected_df.select(*RAW_POSTINGS.names))

        latest_df = postings.get_latest_records(postings.filter_valid_job_ids(raw_df))
        source_df = materialize(
            postings.derive_clean_fields(latest_df, *postings.FETCH_ORDER)
        )
        target_df = self._live.read()
        keys_df = source_df.select("job_id")

        # Resolve conflicts on four narrow columns so full rows are joined only once. Small batches are broadcast.
        matched_df = broadcast_or_lookup(
            target_df.select("job_id", *postings.FETCH_ORDER, "action"),
            keys_df,
            ["job_id"],
        )
        matched_df = matched_df.groupBy("job_id").agg(
            F.max(F.struct(*postings.FETCH_ORDER)).alias("rival"),
            F.bool_or(F.col("action") != "inserted").alias("old"),
        )
        upserts_df = materialize(
            source_df.join(matched_df, "job_id", "left")
            .filter(
                F.isnull("rival") | (F.struct(*postings.FETCH_ORDER) > F.col("rival"))
            )
            .select(
                *JOBS.names,
                "fetched_at",
                F.when(F.col("old"), "updated").otherwise("inserted").alias("action"),
            )
        )
        if not upserts_df.isEmpty():
            unchanged_df = broadcast_or_lookup(
                target_df, upserts_df.select("job_id"), ["job_id"], "left_anti"
            )
            self._publish(upserts_df.unionByName(unchanged_df))

    def expire(self, retention_days: int = RETENTION_DAYS) -> None:
        """Archive rows posted more than ``retention_days`` before the latest posting. Undated rows are retained.

        Rows are archived before they are deleted, and already archived rows are skipped, so a failure
        between the two steps causes neither data loss nor duplicates.
        """
        live_df = self._live.read()
        is_expired = F.col("posted_date") < max_subquery(live_df, "posted_date") - days(
            retention_days
        )
        expired_df = live_df.filter(is_expired)
        if expired_df.isEmpty():
            return
        dedup_key = F.struct("ingest_seq", "job_id", "posted_date").alias("identity")
        archived_df = self.archive.read().filter(
            F.col("posted_date") >= live_df.select(F.min("posted_date")).scalar()
        )
        to_archive_df = expired_df.select("*", dedup_key).join(
            archived_df.select(dedup_key), "identity", "left_anti"
        )
        self.archive.append(to_archive_df.select(*JOBS.names))
        self._publish(live_df.filter(F.isnull("posted_date") | ~is_expired))

    def _publish(self, df: DataFrame) -> None:
        if self._name:
            self._name.check_visible()
        self._live.replace(df)
        self._point_name_at_contents()

    def _point_name_at_contents(self) -> None:
        if self._name and self.exists():
            self._name.point_at(JOBS, self._live.current_folder())
