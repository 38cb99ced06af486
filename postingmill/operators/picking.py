"""Deduplication and top-N selection per key, with map-side reduction before the shuffle."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postingmill.operators import ordered
from postingmill.workspace import materialize

# Up to this value, Spark applies the window group limit before the shuffle.
MAX_TOP_N = 1_000


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: str = "ingest_seq"
) -> DataFrame:
    """Return each key's row with the lowest ``order_by``, which must be non-null. Null keys are grouped as usual."""
    return _deduplicate_by_key(df, keys, lambda row: F.min_by(row, order_by))


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return each key's last row when sorted by the ``order_by`` columns. Null keys are grouped as usual."""
    return _deduplicate_by_key(df, keys, lambda row: F.max_by(row, F.struct(*order_by)))


def _deduplicate_by_key(
    df: DataFrame, keys: Sequence[str], agg_func: Callable[[Column], Column]
) -> DataFrame:
    value_struct = F.struct(*(name for name in df.columns if name not in keys))
    return (
        df.groupBy(*keys)
        .agg(agg_func(value_struct).alias("_row"))
        .select(*keys, "_row.*")
        .select(*df.columns)
    )


def top_rows(
    df: DataFrame, order_by: Sequence[Column | str], limit: int, by: Sequence[str] = ()
) -> DataFrame:
    """Return the first ``limit`` rows by ``order_by``, overall or per ``by`` group, with a 1-based ``position``.

    Intended for small limits; use :func:`scalable_top_rows` if the limit may be large.
    """
    position = F.row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    if by:
        return df.withColumn("position", position).filter(F.col("position") <= limit)
    return df.orderBy(*order_by).limit(limit).withColumn("position", position)


def leading_rows_each(
    df: DataFrame, order_by: Sequence[str], limits: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Like :func:`scalable_top_rows`, but with a per-group ``limit`` column whose values all appear in ``limits``.

    Only groups with a large limit are fully sorted. The others are still limited before the shuffle.
    """
    has_small_limit = F.col("limit") <= MAX_TOP_N
    max_small_limit, max_limit = (
        limits.agg(F.max(F.when(has_small_limit, F.col("limit"))), F.max("limit"))
        .fillna(1)
        .first()
    )
    ranked = top_rows(df.filter(has_small_limit), order_by, max_small_limit, by)
    if max_limit > MAX_TOP_N:
        ranked = ranked.unionByName(
            scalable_top_rows(df.filter(~has_small_limit), order_by, max_limit, by)
        )
    return ranked.filter("position <= limit")


def scalable_top_rows(
    df: DataFrame, order_by: Sequence[str], limit: int, by: Sequence[str]
) -> DataFrame:
    """Like :func:`top_rows`, but for any limit. ``order_by`` sorts ascending and must be unique within a group."""
    if limit <= MAX_TOP_N:
        return top_rows(df, order_by, limit, by)
    ranked = ordered.with_window_measures(
        materialize(df), by, order_by, position=ordered.count_before()
    )
    return ranked.filter(F.col("position") < limit).withColumn(
        "position", (F.col("position") + 1).cast("int")
    )
