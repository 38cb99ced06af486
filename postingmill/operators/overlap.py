"""Exact Jaccard self-join for sets of any size, stored as one member per row."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postingmill.operators import ordered
from postingmill.operators.skew import lookup, tiled_join, with_group_aggregates
from postingmill.workspace import materialize


def find_overlapping_sets(members: DataFrame, threshold: Fraction) -> DataFrame:
    """Return all pairs of sets with a Jaccard similarity of at least ``threshold``.

    ``members`` holds distinct (set, item) rows without nulls. Each pair is returned once, with columns ``small``,
    ``small_size``, ``large``, ``large_size`` and ``shared``.

    Uses prefix filtering (Xiao et al., "Efficient similarity joins for near duplicate detection", 2008).
    A set's most frequent items form its suffix (the ``*_tail`` columns), which is too short to reach the threshold
    alone. Candidates are generated from prefixes only, so an item that is in every set produces no pairs. Suffix
    matches are counted afterwards for the candidates that can still reach the threshold.
    """
    items = _with_suffix_lengths(materialize(members.toDF("set", "item")), threshold)
    small = _prepare_join_side(items, "small")
    large = _prepare_join_side(items, "large")
    pair_cols = ["small", "small_size", "large", "large_size"]

    def reaches_threshold(intersection_size: Column) -> Column:
        union_size = F.col("small_size") + F.col("large_size") - intersection_size
        return (
            intersection_size * threshold.denominator
            >= union_size * threshold.numerator
        )

    candidates = materialize(
        tiled_join(
            large.filter("NOT in_large_tail"),
            small.filter("NOT in_small_tail"),
            ["item"],
        )
        .filter(F.struct("small_size", "small") < F.struct("large_size", "large"))
        .filter(reaches_threshold(F.col("small_size")))
        .groupBy(*pair_cols, F.greatest("small_tail", "large_tail").alias("uncounted"))
        .agg(F.count("*").alias("shared"))
        .filter(reaches_threshold(F.col("shared") + F.col("uncounted")))
        .drop("uncounted")
    )
    small_suffix_matches = lookup(
        small.filter("in_small_tail"), candidates, ["small", "small_size"]
    ).join(large, ["large", "item"], "left_semi")
    large_suffix_only_matches = lookup(
        large.filter("in_large_tail"), candidates, ["large", "large_size"]
    ).join(small.filter("NOT in_small_tail"), ["small", "item"], "left_semi")
    suffix_matches = small_suffix_matches.select(*pair_cols).union(
        large_suffix_only_matches.select(*pair_cols)
    )
    return (
        candidates.unionByName(suffix_matches.withColumn("shared", F.lit(1)))
        .groupBy(*pair_cols)
        .agg(F.sum("shared").alias("shared"))
        .filter(reaches_threshold(F.col("shared")))
    )


def _with_suffix_lengths(members: DataFrame, threshold: Fraction) -> DataFrame:
    """Return items found in multiple sets, with their set's size and suffix lengths and their position from the end."""
    with_frequency = materialize(
        with_group_aggregates(members, ["item"], holders=F.count("*"))
    )
    ranked = ordered.with_window_measures(
        with_frequency,
        ["set"],
        ["holders", "item"],
        rarer=ordered.count_before(),
        size=ordered.total(F.lit(1)),
    )

    def max_length_below(fraction: Fraction) -> Column:
        return F.expr(f"(size * {fraction.numerator} - 1) div {fraction.denominator}")

    # The smaller set of a pair must overlap by a larger fraction, so its suffix can be longer. Shorten it by an
    # eighth so that a pair needs several prefix matches to be verified, which prunes coincidental matches.
    max_small_suffix = max_length_below(2 * threshold / (1 + threshold))
    return materialize(
        ranked.filter("holders > 1").select(
            "set",
            "item",
            "size",
            (F.col("size") - F.col("rarer")).alias("from_end"),
            (max_small_suffix - F.floor(max_small_suffix / 8)).alias("small_tail"),
            max_length_below(threshold).alias("large_tail"),
        )
    )


def _prepare_join_side(items: DataFrame, side: str) -> DataFrame:
    return items.select(
        F.col("set").alias(side),
        "item",
        F.col("size").alias(f"{side}_size"),
        f"{side}_tail",
        (F.col("from_end") <= F.col(f"{side}_tail")).alias(f"in_{side}_tail"),
    )
