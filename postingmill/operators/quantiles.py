"""Exact quantiles for groups of any size."""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postingmill.operators import ordered
from postingmill.workspace import materialize


def exact_quantiles(
    df: DataFrame, keys: Sequence[str], value_col: str, **quantiles: Fraction
) -> DataFrame:
    """Return each group's ``size`` n and, for each quantile q, the value at ascending rank ceil(q * n).

    Spark's ``percentile_disc`` buffers a group's values in one task's memory. This uses cumulative counts
    over the distinct values instead. Null values are ignored.
    """
    value_counts = materialize(
        df.filter(F.isnotnull(value_col)).groupBy(*keys, value_col).count()
    )
    ranked = ordered.with_window_measures(
        value_counts,
        keys,
        [value_col],
        below=ordered.sum_before(F.col("count")),
        size=ordered.total(F.col("count")),
    )
    quantile_exprs = [
        F.max(
            F.when(
                F.col("below") * q.denominator < F.col("size") * q.numerator,
                F.col(value_col),
            )
        ).alias(name)
        for name, q in quantiles.items()
    ]
    return ranked.groupBy(*keys).agg(F.max("size").alias("size"), *quantile_exprs)
