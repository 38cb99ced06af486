"""Choose broadcast joins by measured size when Spark's own estimate is missing or inaccurate."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

MAX_BROADCAST_BYTES_SETTING = "spark.postingmill.maxBroadcastBytes"
DEFAULT_MAX_BROADCAST_BYTES = 32 * 1024 * 1024

_ROW_OVERHEAD_BYTES = 64


def estimate_size_bytes(df: DataFrame) -> Column:
    """Return an aggregate that estimates size as the bytes of each row cast to string, plus a per-row overhead."""
    row_bytes = (
        F.octet_length(F.struct(*df.columns).cast("string")) + _ROW_OVERHEAD_BYTES
    )
    return F.coalesce(F.sum(row_bytes), F.lit(0))


def fits_broadcast(spark: SparkSession, size_bytes: int) -> bool:
    """Return whether ``size_bytes`` is within the configured broadcast threshold."""
    return size_bytes <= int(
        spark.conf.get(MAX_BROADCAST_BYTES_SETTING, str(DEFAULT_MAX_BROADCAST_BYTES))
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Measure ``df`` in one pass and hint a broadcast join if it fits, or a sort-merge join otherwise."""
    (size_bytes,) = df.agg(estimate_size_bytes(df)).first()
    return (
        F.broadcast(df)
        if fits_broadcast(df.sparkSession, size_bytes)
        else disable_broadcast(df)
    )


def disable_broadcast(df: DataFrame) -> DataFrame:
    """Prevent a broadcast join for a DataFrame whose size Spark underestimates, as it does after any explode."""
    return df.hint("merge")
