"""Spark catalog registration for the Parquet directories that the library maintains."""

import json
import logging
import uuid

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from postingmill.schemas import to_ddl

logger = logging.getLogger(__name__)


class TableName:
    """A table identifier in the Spark catalog. The table does not have to exist yet."""

    def __init__(self, spark: SparkSession, name: str):
        self.spark, self.name = spark, name

    def check_visible(self) -> None:
        """Refuse a name under which queries would find a temporary view instead of the table."""
        if self._kind() == "TEMPORARY":
            raise ValueError(
                f"The temporary view {self.name} hides the table of that name. Drop it first."
            )

    def define(self, schema: StructType, location: str) -> None:
        """Create an external table at ``location``, unless the name already exists."""
        create_sql = f"CREATE TABLE IF NOT EXISTS IDENTIFIER(:name) ({to_ddl(schema)}) USING parquet LOCATION :folder"
        self._run(create_sql, folder=location)

    def point_at(self, schema: StructType, location: str) -> None:
        """Register the table with exactly this schema and location, replacing any existing definition."""
        if self._is_plain_folder_with(schema):
            self._run(
                "ALTER TABLE IDENTIFIER(:name) SET LOCATION :folder", folder=location
            )
        else:
            self.release()
            self.define(schema, location)

    def release(self) -> None:
        """Free the name without deleting data. A managed table is renamed, since dropping it deletes its files."""
        self.check_visible()
        table_type = self._kind()
        if table_type == "MANAGED":
            backup_name = f"{self.name}_replaced_{uuid.uuid4().hex[:8]}"
            self._run(
                "ALTER TABLE IDENTIFIER(:name) RENAME TO IDENTIFIER(:aside)",
                aside=backup_name,
            )
            if any(
                column.isPartition
                for column in self.spark.catalog.listColumns(backup_name)
            ):
                # The files have moved, but the partition metadata may still point to the old locations.
                self._run(
                    "REPAIR TABLE IDENTIFIER(:aside) SYNC PARTITIONS", aside=backup_name
                )
            logger.warning(
                "The earlier table %s is now called %s", self.name, backup_name
            )
        elif table_type:
            self._run(
                f"DROP {'VIEW' if table_type == 'VIEW' else 'TABLE'} IDENTIFIER(:name)"
            )

    def _kind(self) -> str | None:
        catalog = self.spark.catalog
        return (
            catalog.getTable(self.name).tableType
            if catalog.tableExists(self.name)
            else None
        )

    def _is_plain_folder_with(self, schema: StructType) -> bool:
        if self._kind() != "EXTERNAL" or to_ddl(
            self.spark.table(self.name).schema
        ) != to_ddl(schema):
            return False
        metadata = json.loads(
            self._run("DESCRIBE TABLE EXTENDED IDENTIFIER(:name) AS JSON")[0][0]
        )
        is_partitioned_or_bucketed = metadata.get("partition_columns") or metadata.get(
            "bucket_columns"
        )
        return (
            metadata.get("provider", "").lower() == "parquet"
            and not is_partitioned_or_bucketed
        )

    def _run(self, statement: str, **params: str) -> list:
        return self.spark.sql(statement, {"name": self.name, **params}).collect()
