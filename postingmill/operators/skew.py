"""Hot-key detection and joins that handle data skew."""

from collections import defaultdict
from collections.abc import Sequence
from math import ceil, log2

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postingmill.operators.broadcasting import (
    fits_broadcast,
    disable_broadcast,
    estimate_size_bytes,
)
from postingmill.workspace import materialize

MIN_HOT_ROWS_SETTING = "spark.postingmill.minHotRows"
DEFAULT_MIN_HOT_ROWS = 20_000

# Expected number of sampled rows for a key at the hot-key threshold.
_SAMPLED_ROWS_AT_THRESHOLD = 200


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_min_hot_rows(spark: SparkSession) -> int:
    """Return the minimum row count for a key to be treated as hot."""
    return int(spark.conf.get(MIN_HOT_ROWS_SETTING, str(DEFAULT_MIN_HOT_ROWS)))


def hot_keys(df: DataFrame, keys: Sequence[str]) -> Column | None:
    """Return a predicate for keys with more rows than an average shuffle partition, or None if there are none."""
    salt_buckets = estimate_salt_buckets(df, keys)
    return None if salt_buckets is None else salt_buckets > 1


def estimate_salt_buckets(df: DataFrame, keys: Sequence[str]) -> Column | None:
    """Estimate the salt buckets per key that keep each within half an average partition; None if no key is hot.

    Runs one job over a sample of key hashes. There are fewer hot keys than partitions, which bounds the data
    collected to the driver. The estimate only affects partitioning and never changes a result.
    """
    spark = df.sparkSession
    num_partitions = get_shuffle_partitions(spark)
    min_rows = get_min_hot_rows(spark)
    fraction = min(1.0, _SAMPLED_ROWS_AT_THRESHOLD / min_rows)
    key_hash = F.xxhash64(*keys)
    counts = dict(
        df.select(key_hash.alias("hash"))
        .sample(fraction, seed=0)
        .rollup("hash")
        .count()
        .filter(F.col("count") >= min_rows * fraction)
        .orderBy(F.desc("count"))
        .take(num_partitions + 1)
    )
    total = counts.pop(None, 0)
    # Round bucket counts up to powers of two to limit the number of CASE branches.
    hashes_by_bucket_count = defaultdict(list)
    for hash_value, count in counts.items():
        if count * num_partitions > total:
            hashes_by_bucket_count[
                min(num_partitions, 2 ** ceil(log2(2 * count * num_partitions / total)))
            ].append(hash_value)
    cases = [
        F.when(key_hash.isin(hashes), bucket_count)
        for bucket_count, hashes in hashes_by_bucket_count.items()
    ]
    return F.coalesce(*cases, F.lit(1)) if cases else None


def salted_join(
    fact_df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    salt_buckets: Column | None,
    how: str = "inner",
) -> DataFrame:
    """Equi-join by splitting each key's fact rows across ``salt_buckets`` and replicating its lookup rows to each.

    The salt is a hash of the whole fact row, so partitioning is deterministic across task retries.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"A {how} join would repeat the copied rows.")
    fact_types = dict(fact_df.dtypes)
    lookup_types = dict(lookup_df.dtypes)
    if any(fact_types[key] != lookup_types[key] for key in keys):
        raise TypeError(
            f"Both sides need the same types for {', '.join(keys)}, or their hashes differ."
        )
    if salt_buckets is None:
        return fact_df.join(lookup_df, list(keys), how)
    salt_buckets = salt_buckets.cast("long")
    salted = fact_df.withColumn(
        "_salt", F.pmod(F.xxhash64(*fact_df.columns), salt_buckets)
    )
    replicated = lookup_df.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), salt_buckets - 1))
    )
    return salted.join(replicated, [*keys, "_salt"], how).drop("_salt")


def lookup(
    fact_df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join with automatic salting of the hot keys in ``fact_df``.

    ``fact_df`` is read twice; materialize it first if it is expensive to compute.
    """
    return salted_join(
        fact_df, lookup_df, keys, estimate_salt_buckets(fact_df, keys), how
    )


def broadcast_or_lookup(
    fact_df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Like :func:`lookup`, for a table that is often small and cheap to size. If broadcast, ``fact_df`` is read once."""
    (size_bytes,) = lookup_df.agg(estimate_size_bytes(lookup_df)).first()
    if fits_broadcast(fact_df.sparkSession, size_bytes):
        return fact_df.join(F.broadcast(lookup_df), list(keys), how)
    return lookup(fact_df, disable_broadcast(lookup_df), keys, how)


def tiled_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Inner-join on keys that may be skewed on either or both sides (fragment-and-replicate join).

    A hot key's rows are hashed into bands on each side, and every pair of bands is joined as a separate
    tile. A row is replicated once per band of the other side, so the replicated input stays far smaller than
    the output. Both sides are read more than once.
    """
    rows_per_band = max(1, get_min_hot_rows(left.sparkSession) // 10)
    tagged_keys = left.select(*keys, F.lit(True).alias("_is_left")).union(
        right.select(*keys, F.lit(False))
    )
    band_counts = [
        F.greatest(F.ceil(F.count_if(on_side) / rows_per_band), F.lit(1)).alias(name)
        for name, on_side in {
            "_left_band": F.col("_is_left"),
            "_right_band": ~F.col("_is_left"),
        }.items()
    ]
    skewed_keys = materialize(
        tagged_keys.groupBy(*keys)
        .agg(*band_counts)
        .filter("_left_band > 1 OR _right_band > 1")
    )
    if skewed_keys.isEmpty():
        return left.join(disable_broadcast(right), list(keys))

    def assign_tiles(
        df: DataFrame, own_band_col: str, other_band_col: str
    ) -> DataFrame:
        return (
            lookup(df, skewed_keys, keys, "left")
            .fillna(1, [own_band_col, other_band_col])
            .withColumn(own_band_col, F.pmod(F.xxhash64(*df.columns), own_band_col))
            .withColumn(
                other_band_col,
                F.explode(F.sequence(F.lit(0), F.col(other_band_col) - 1)),
            )
        )

    tile_cols = ["_left_band", "_right_band"]
    return (
        assign_tiles(left, *tile_cols)
        .join(
            disable_broadcast(assign_tiles(right, *reversed(tile_cols))),
            [*keys, *tile_cols],
        )
        .drop(*tile_cols)
    )


def with_group_aggregates(
    df: DataFrame, keys: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Add group-level aggregates to each row, like a window over ``keys`` but for groups of any size.

    Rows with a null key are dropped.
    """
    aggregated = df.groupBy(*keys).agg(
        *(expr.alias(name) for name, expr in aggregates.items())
    )
    return lookup(df, disable_broadcast(aggregated), keys)
