"""Window functions that scale to skewed keys.

A standard window sorts all rows of a key in one task. :func:`with_window_measures` range-partitions each hot key
into consecutive slices, evaluates the window per slice, and merges in the partial aggregates of the other slices.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from postingmill.operators.skew import hot_keys
from postingmill.workspace import materialize


@dataclass(frozen=True)
class WindowMeasure:
    """A window calculation that can be computed per slice and then merged.

    ``over`` is applied to the rows of a slice, and again to the slices of a key after ``summarize`` has
    aggregated each to one value. ``merge`` takes the within-slice and cross-slice results, in that order.
    """

    value: Column
    over: Callable[[Column, WindowSpec], Column]
    summarize: Callable[[Column, Column], Column]
    merge: Callable[[Column, Column], Column]


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def sum_before(value: Column) -> WindowMeasure:
    """Sum ``value`` over the key's preceding rows, returning 0 for its first row."""
    return WindowMeasure(
        value,
        over=lambda v, window: F.coalesce(
            F.sum(v).over(_preceding_frame(window)), F.lit(0)
        ),
        summarize=lambda v, _: F.sum(v),
        merge=lambda within_slice, across_slices: within_slice + across_slices,
    )


def count_before() -> WindowMeasure:
    """Count the key's preceding rows."""
    return sum_before(F.lit(1))


def total(value: Column) -> WindowMeasure:
    """Sum ``value`` over all of the key's rows."""
    return WindowMeasure(
        value,
        over=lambda v, window: F.sum(v).over(_unbounded_frame(window)),
        summarize=lambda v, _: F.sum(v),
        merge=lambda _, across_slices: across_slices,
    )


def max_before(value: Column) -> WindowMeasure:
    """Return the maximum value among the key's preceding rows."""
    return WindowMeasure(
        value,
        over=lambda v, window: F.max(v).over(_preceding_frame(window)),
        summarize=lambda v, _: F.max(v),
        merge=F.greatest,
    )


def first_before(value: Column) -> WindowMeasure:
    """Return the first non-null value among the key's preceding rows."""
    return WindowMeasure(
        value,
        over=lambda v, window: F.first(v, ignorenulls=True).over(
            _preceding_frame(window)
        ),
        summarize=lambda v, sort_key: F.min_by(v, F.when(v.isNotNull(), sort_key)),
        merge=lambda within_slice, across_slices: F.coalesce(
            across_slices, within_slice
        ),
    )


def last_before(value: Column) -> WindowMeasure:
    """Return the last non-null value among the key's preceding rows. Wrap it in a struct for ``lag`` semantics."""
    return WindowMeasure(
        value,
        over=lambda v, window: F.last(v, ignorenulls=True).over(
            _preceding_frame(window)
        ),
        summarize=lambda v, sort_key: F.max_by(v, F.when(v.isNotNull(), sort_key)),
        merge=F.coalesce,
    )


def next_value(value: Column) -> WindowMeasure:
    """Return the value from the key's next row, like ``lead``. Nullable values must be wrapped in a struct."""
    return WindowMeasure(
        value,
        over=lambda v, window: F.lead(v).over(window),
        summarize=F.min_by,
        merge=F.coalesce,
    )


def with_window_measures(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    **measures: WindowMeasure,
) -> DataFrame:
    """Add one column per measure, over a window partitioned by ``keys`` and sorted ascending by ``order_by``.

    ``order_by`` must be unique within a key. Without keys the window is global. ``df`` is read
    more than once; materialize it first if it is expensive to compute.
    """
    if not keys:
        return _compute_slice_measures(
            _assign_range_slices(df, keys, order_by), keys, order_by, measures
        )
    return with_window_measures_for_skew(
        df, keys, order_by, hot_keys(df, keys), **measures
    )


def with_window_measures_for_skew(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    is_hot: Column | None,
    **measures: WindowMeasure,
) -> DataFrame:
    """Like :func:`with_window_measures`, but with a precomputed hot-key predicate."""
    window = Window.partitionBy(*keys).orderBy(*order_by)
    window_cols = {
        name: measure.over(measure.value, window) for name, measure in measures.items()
    }
    if is_hot is None:
        return df.withColumns(window_cols)
    hot_df = _compute_slice_measures(
        _assign_range_slices(df.filter(is_hot), keys, order_by),
        keys,
        order_by,
        measures,
    )
    return df.filter(~is_hot).withColumns(window_cols).unionByName(hot_df)


def with_partitioned_window_measures(
    df: DataFrame,
    partition_col: str,
    order_by: Sequence[str],
    **measures: WindowMeasure,
) -> DataFrame:
    """Add global window measures to a table already split into consecutive partitions of bounded size."""
    return _compute_slice_measures(
        df.withColumn("_slice", F.struct(F.col(partition_col).alias("_number"))),
        [],
        order_by,
        measures,
    )


def _assign_range_slices(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    # Range boundaries are sampled, so materialize the slice assignment before anything depends on it.
    slice_id = F.struct(*keys, F.spark_partition_id().alias("_number"))
    return materialize(
        df.repartitionByRange(*keys, *order_by).withColumn("_slice", slice_id)
    )


def _compute_slice_measures(
    sliced: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    measures: dict[str, WindowMeasure],
) -> DataFrame:
    partial_aggregates = sliced.groupBy("_slice").agg(
        *(
            measure.summarize(measure.value, F.struct(*order_by)).alias(name)
            for name, measure in measures.items()
        )
    )
    # This window sees only one row per slice, regardless of how many input rows the key has.
    cross_slice_window = Window.partitionBy(*(f"_slice.{key}" for key in keys)).orderBy(
        "_slice._number"
    )
    cross_slice_values = F.struct(
        *(
            measure.over(F.col(name), cross_slice_window).alias(name)
            for name, measure in measures.items()
        )
    )
    cross_slice_df = partial_aggregates.select(
        "_slice", cross_slice_values.alias("_carried")
    )

    slice_window = Window.partitionBy("_slice").orderBy(*order_by)
    merged_cols = {
        name: measure.merge(
            measure.over(measure.value, slice_window), F.col("_carried")[name]
        )
        for name, measure in measures.items()
    }
    return (
        sliced.join(cross_slice_df, "_slice")
        .withColumns(merged_cols)
        .drop("_slice", "_carried")
    )
