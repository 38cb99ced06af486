"""Employer table built from the company details in landed files, which the cleaning step drops."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postingmill.functions.json_text import (
    entries,
    extract_non_empty_string,
    prefix_strings,
    get_last_value,
)
from postingmill.operators.broadcasting import broadcast_if_small
from postingmill.operators.picking import first_per_key
from postingmill.schemas import TABLES, to_ddl
from postingmill.sources import landing
from postingmill.sources.stores import AppendTable, KeyedTable
from postingmill.workspace import materialize

_DETAIL_FIELD_TYPES = {"industry": "string", "followers": "bigint"}


class EmployerTable:
    """Employer table stored under ``path``. Merges are idempotent and independent of file order and batching.

    Each value is stored with its source file and position. The table also holds one marker row per
    merged ``file_id``, so that a file's marker and its updates are committed atomically.
    """

    def __init__(self, spark: SparkSession, path: str):
        detail_fields = (
            f"{name} struct<file_id: bigint, position: int, value: {data_type}>"
            for name, data_type in _DETAIL_FIELD_TYPES.items()
        )
        schema = f"company string, file_id bigint, {', '.join(detail_fields)}, records bigint, last_landed timestamp_ntz"
        self._table = KeyedTable(
            spark, f"{path}/details", schema, ["company", "file_id"]
        )
        self.quarantine = AppendTable(
            spark, f"{path}/unreadable_files", to_ddl(TABLES["landed_files"])
        )

    def read(self) -> DataFrame:
        """Return each company's last known industry and followers, record count and latest landing time."""
        detail_cols = (F.col(name).value.alias(name) for name in _DETAIL_FIELD_TYPES)
        return (
            self._table.read()
            .filter(F.isnotnull("company"))
            .select("company", *detail_cols, "records", "last_landed")
        )

    def merge(self, files: DataFrame) -> None:
        """Upsert company details from files not yet merged, and quarantine unreadable files."""
        merged_file_ids = self._table.read(matching=files.select("file_id")).select(
            "file_id"
        )
        parsed = materialize(
            landing.parse_files(
                files.join(broadcast_if_small(merged_file_ids), "file_id", "left_anti")
            )
        )
        unreadable = landing.unreadable_files(parsed).join(
            self.quarantine.read(), "file_id", "left_anti"
        )
        self.quarantine.append(first_per_key(unreadable, ["file_id"], "landed_at"))

        updates = materialize(
            _aggregate_by_company(
                _extract_company_details(landing.explode_records(parsed)).distinct()
            )
        )
        existing = self._table.read(matching=updates.select("company")).drop("file_id")
        employers = _aggregate_by_company(updates.unionByName(existing))
        file_ids = parsed.select("file_id").distinct()
        self._table.update(
            employers.unionByName(file_ids, allowMissingColumns=True),
            self._table.next_number(),
        )


def _extract_company_details(records: DataFrame) -> DataFrame:
    """Return one row per record with a company name and a details object. Values of the wrong JSON type become null."""

    def parse_once(prefixed_json: Column) -> Column:
        return F.explode(F.array(entries(prefixed_json)))

    def with_provenance(value: Column) -> Column:
        return F.when(
            F.isnotnull(value), F.struct("file_id", "position", value.alias("value"))
        )

    return (
        records.withColumn("fields", parse_once(prefix_strings(F.col("record"))))
        .withColumn("details", parse_once(get_last_value("fields", "company_details")))
        .withColumn(
            "company", extract_non_empty_string(get_last_value("fields", "company"))
        )
        .dropna(subset=["company", "details"])
        .select(
            "file_id",
            "position",
            "company",
            with_provenance(
                extract_non_empty_string(get_last_value("details", "industry"))
            ).alias("industry"),
            with_provenance(
                get_last_value("details", "followers").try_cast("bigint")
            ).alias("followers"),
            F.lit(1).alias("records"),
            F.col("landed_at").alias("last_landed"),
        )
    )


def _aggregate_by_company(df: DataFrame) -> DataFrame:
    latest_values = (
        F.max(name).alias(name) for name in (*_DETAIL_FIELD_TYPES, "last_landed")
    )
    return df.groupBy("company").agg(*latest_values, F.sum("records").alias("records"))
