"""A typed history of the jobs table, backfilled from the CSV exports of earlier weeks."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postingmill.schemas import CLEAN_FIELDS, to_ddl
from postingmill.sources.csv_export import read_jobs_csv
from postingmill.sources.folders import Folder, get_overwrite_writer
from postingmill.sources.tables import create_empty_df

_WEEK_PARTITION_PREFIX = "week="


class HistoryTable:
    """History table stored under ``path``, partitioned by ``week`` to allow partition pruning."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def read(self) -> DataFrame:
        """Return every exported row with its ``week``."""
        schema = f"week date, {to_ddl(CLEAN_FIELDS)}"
        if not self._weeks_in(self.path):
            return create_empty_df(self.spark, schema)
        return (
            self.spark.read.schema(schema)
            .parquet(self.path)
            .select("week", *CLEAN_FIELDS.names)
        )

    def load(self, archive_path: str, weeks: Collection[date] | None = None) -> None:
        """Load the given weeks (all by default) from the archive's ``week=YYYY-MM-DD`` subfolders.

        Each export overwrites only its own week's partition. Empty fields become null.
        """
        weeks = self._weeks_in(archive_path) if weeks is None else set(weeks)
        if not weeks:
            return
        exports = read_jobs_csv(
            self.spark,
            [
                f"{archive_path}/{_WEEK_PARTITION_PREFIX}{week}"
                for week in sorted(weeks)
            ],
        )
        week = (
            F.regexp_extract(
                "_metadata.file_path", f"{_WEEK_PARTITION_PREFIX}([0-9-]+)/[^/]*$", 1
            )
            .cast("date")
            .alias("week")
        )
        typed_df = exports.select(
            week, *(F.col(field.name).cast(field.dataType) for field in CLEAN_FIELDS)
        )

        # Dynamic partition overwrite only replaces partitions that receive rows, so clear now-empty weeks explicitly.
        if reloaded_weeks := weeks & self._weeks_in(self.path):
            for empty_week in reloaded_weeks - {
                row.week for row in typed_df.select("week").distinct().collect()
            }:
                get_overwrite_writer(
                    create_empty_df(self.spark, CLEAN_FIELDS),
                    f"{self.path}/{_WEEK_PARTITION_PREFIX}{empty_week}",
                ).save(format="parquet")
        writer = get_overwrite_writer(typed_df, self.path).option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.partitionBy("week").save(format="parquet")

    def _weeks_in(self, path: str) -> set[date]:
        return {
            date.fromisoformat(name.removeprefix(_WEEK_PARTITION_PREFIX))
            for name in Folder(self.spark, path).names(f"{_WEEK_PARTITION_PREFIX}*")
        }
