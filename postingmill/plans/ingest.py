"""Ingest landed files into the raw backup."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postingmill.operators import ordered
from postingmill.operators.broadcasting import broadcast_if_small
from postingmill.sources import landing
from postingmill.sources.backup import backup_json_records
from postingmill.sources.tables import overwrite_table
from postingmill.workspace import materialize

logger = logging.getLogger(__name__)


def ingest_files(
    files_df: DataFrame, backup_path: str, quarantine_path: str
) -> DataFrame:
    """Overwrite the backup with all parsed records and the quarantine with the unreadable files.

    Returns ``file_id``, ``position`` and the raw fields of every record. In the backup, ``ingest_seq``
    increases with (``file_id``, ``position``) but may have gaps, and ``fetched_at`` is the file's landing time.
    """
    parsed_df = materialize(landing.parse_files(files_df))
    if unreadable_count := overwrite_table(
        landing.unreadable_files(parsed_df), quarantine_path
    ).count():
        logger.warning(
            "Set %d unreadable files aside in %s", unreadable_count, quarantine_path
        )

    sequenced_df = landing.explode_records(with_start_offsets(parsed_df)).select(
        (F.col("start") + F.col("position")).alias("ingest_seq"),
        F.col("landed_at").alias("fetched_at"),
        "file_id",
        "position",
        "record",
    )
    backup_json_records(sequenced_df, backup_path)
    return landing.with_raw_fields(landing.explode_records(parsed_df.drop("landed_at")))


def with_start_offsets(parsed_df: DataFrame) -> DataFrame:
    """Add ``start``, the sequence number of each file's first record.

    Each file ID reserves a range sized to the largest file, which avoids shuffling the files. Falls back to
    joining a cumulative record count if the IDs span too wide a range for the offsets to fit in 64 bits.
    """
    sizes_df = parsed_df.select(
        "file_id", F.array_size("records").alias("size")
    ).filter("size > 0")
    min_id, max_id, stride = (
        sizes_df.agg(F.min("file_id"), F.max("file_id"), F.max("size"))
        .fillna(0)
        .first()
    )
    non_empty_df = parsed_df.filter(F.array_size("records") > 0)
    if (max_id - min_id + 1) * stride < 2**63:
        return non_empty_df.withColumn("start", (F.col("file_id") - min_id) * stride)
    offsets_df = ordered.with_window_measures(
        sizes_df, [], ["file_id"], start=ordered.sum_before(F.col("size"))
    ).drop("size")
    return non_empty_df.join(broadcast_if_small(offsets_df), "file_id")
