"""Snapshot table of the postings from each search's latest successful run."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postingmill import runs
from postingmill.operators.picking import first_per_key
from postingmill.operators.skew import lookup
from postingmill.postings import derive_clean_fields
from postingmill.schemas import JOBS, to_ddl
from postingmill.sources.stores import SnapshotTable
from postingmill.workspace import materialize


class SearchSnapshots:
    """The snapshot table at ``path``.

    In addition to its postings, each search has one marker row identifying its current run. The marker
    tracks runs with no records, so that an older run cannot overwrite them.
    """

    def __init__(self, spark: SparkSession, path: str):
        schema = (
            f"search_id bigint, run_id bigint, started_at timestamp_ntz, {to_ddl(JOBS)}"
        )
        self._table = SnapshotTable(spark, path, schema)

    def read(self) -> DataFrame:
        """Return the cleaned postings of each search, with ``search_id`` and ``run_id``."""
        return self._table.read().filter(F.isnotnull("ingest_seq")).drop("started_at")

    def load(self, raw_df: DataFrame, log: DataFrame) -> None:
        """Load runs and their records. Loads are idempotent and can be applied in any order.

        A later run replaces only its own search's rows. Late-arriving records are added to the current run.
        """
        incoming_runs_df = runs.successful_runs(log)
        stored_runs_df = (
            self._table.read()
            .filter(F.isnull("ingest_seq"))
            .select(*incoming_runs_df.columns)
        )
        latest_runs_df = materialize(
            runs.latest_runs(incoming_runs_df.union(stored_runs_df))
        )

        run_keys_df = latest_runs_df.drop("started_at")
        incoming_df = derive_clean_fields(
            lookup(raw_df, run_keys_df, ["run_id"]), "ingest_seq", *run_keys_df.columns
        )
        retained_df = lookup(self.read(), run_keys_df, ["run_id"], "left_semi")
        snapshots_df = first_per_key(
            incoming_df.unionByName(retained_df), ["run_id", "job_id"]
        )
        self._table.replace(
            latest_runs_df.unionByName(snapshots_df, allowMissingColumns=True)
        )
