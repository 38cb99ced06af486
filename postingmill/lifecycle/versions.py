"""Reconstruct the posting change history that each refresh overwrites."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postingmill.operators import ordered
from postingmill.operators.skew import hot_keys
from postingmill.postings import FETCH_ORDER, filter_valid_job_ids

TRACKED_FIELDS = ["job_title", "company", "location", "work_type"]


def build_version_history(raw: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one version per change to a posting's tracked fields, in fetch order.

    Reverting to earlier values creates a new version. ``valid_to`` is null for the current version.
    """
    records = filter_valid_job_ids(raw).select(
        "job_id", *FETCH_ORDER, F.struct(*TRACKED_FIELDS).alias("state")
    )
    window_args = (["job_id"], FETCH_ORDER, hot_keys(records, ["job_id"]))
    indexed = ordered.with_window_measures_for_skew(
        records,
        *window_args,
        previous=ordered.last_before(F.col("state")),
        index=ordered.count_before(),
        size=ordered.total(F.lit(1)),
    )
    versions = ordered.with_window_measures_for_skew(
        indexed.filter(~F.equal_null("state", "previous")).drop("previous"),
        *window_args,
        earlier=ordered.count_before(),
        successor=ordered.next_value(F.struct("fetched_at", "index")),
    )
    return versions.select(
        "job_id",
        (F.col("earlier") + 1).cast("int").alias("version"),
        "state.*",
        F.col("fetched_at").alias("valid_from"),
        F.col("successor.fetched_at").alias("valid_to"),
        (F.coalesce("successor.index", "size") - F.col("index")).alias("records"),
    )
