"""Base classes for streaming jobs: checkpointing, triggers and exactly-once micro-batch writes.

No job uses a watermark. Records arrive up to weeks late and postings can reappear at any time. Every result
must include them, and a watermark would drop them.
"""

from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from postingmill.sources.folders import get_overwrite_writer
from postingmill.sources.stores import AppendTable, KeyedTable, SnapshotTable

# State grows with the number of postings, so keep it on disk rather than on the executor heap.
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class StreamJob(ABC):
    """A streaming job that stores its checkpoint and tables in ``folder``. Reusing the folder resumes the job.

    Subclasses set ``output`` to their result table and must commit it last in :meth:`apply`.
    """

    output: AppendTable | KeyedTable | SnapshotTable

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    @abstractmethod
    def prepare(self, *streams: DataFrame) -> DataFrame:
        """Build the streaming transformation. Aggregations emit only the groups updated by each micro-batch."""

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Commit one micro-batch of :meth:`prepare`'s output, based on the table state before that batch."""

    def read(self) -> DataFrame:
        """Return the result as of the last committed batch."""
        return self.output.read()

    def start(self, *streams: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query with trigger interval ``every``, such as "5 minutes", or ``availableNow`` if omitted."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = (
            self.prepare(*streams)
            .writeStream.outputMode("update")
            .foreachBatch(self._apply_once)
        )
        with _temporary_conf_defaults(self.spark, _STATE_STORE_SETTINGS):
            return (
                writer.trigger(**trigger)
                .option("checkpointLocation", f"{self.folder}/checkpoint")
                .start()
            )

    def catch_up(self, *streams: DataFrame) -> DataFrame:
        """Process all available input and return the result."""
        self.start(*streams).awaitTermination()
        return self.read()

    def stage(self, df: DataFrame, name: str) -> DataFrame:
        """Materialize ``df`` in a staging directory for reuse within a batch. The next batch overwrites it."""
        path = f"{self.folder}/staging/{name}"
        get_overwrite_writer(df, path).save(format="parquet")
        # Read with the job's session: stateful streams disable adaptive query execution in the micro-batch session.
        return self.spark.read.schema(df.schema).parquet(path)

    def _apply_once(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.output.is_committed(batch_id):
            # The batch was committed but not checkpointed. Consume its rows so Spark still updates its state store.
            batch_df.write.format("noop").mode("append").save()
        else:
            self.apply(batch_df, batch_id)


class FirstArrivalDedupJob(StreamJob):
    """Deduplicates a stream, keeping the record with the lowest ``ingest_seq`` per key. Files must arrive in that order.

    ``dropDuplicates`` would keep an arbitrary record within a batch and shuffle all of a key's records to one
    task. Here the state holds only the minimum ``ingest_seq`` per key, and the records bypass the state store.
    """

    keys = ("job_id",)

    @abstractmethod
    def records(self, raw_df: DataFrame) -> DataFrame:
        """Select the records to deduplicate, with the columns that :meth:`add` needs."""

    @abstractmethod
    def add(self, deduped_df: DataFrame, batch_id: int) -> None:
        """Commit the batch's records that are the first for their key. Stage them if they are used more than once."""

    def prepare(self, raw_df: DataFrame) -> DataFrame:
        records_df = self.records(raw_df)
        first_seq_df = records_df.groupBy(*self.keys).agg(
            F.min("ingest_seq").alias("first_seq")
        )
        return records_df.unionByName(first_seq_df, allowMissingColumns=True)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        first_record = F.min_by(
            F.struct(*batch_df.drop(*self.keys, "first_seq").columns), "ingest_seq"
        )
        earliest_df = batch_df.groupBy(*self.keys).agg(
            first_record.alias("record"), F.min("first_seq").alias("first_seq")
        )
        self.add(
            earliest_df.filter("record.ingest_seq = first_seq").select(
                *self.keys, "record.*"
            ),
            batch_id,
        )


@contextmanager
def _temporary_conf_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
