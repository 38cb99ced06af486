"""Multi-word hash signatures that match for similar sets and rarely collide otherwise.

Both schemes take sets with ``id``, ``owner``, ``block`` and ``words``, and return one row per set and ``signature``.
"""

from fractions import Fraction
from itertools import combinations
from math import ceil, log

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_SET_COLUMNS = ["id", "owner", "block"]

_PARTS_PER_SIGNATURE = 3
_MAX_DIFFERENCES_PER_GROUP = 4

_HASHES_PER_BAND = 5
_FALSE_NEGATIVE_RATE = 0.03


def partition_signatures(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Generate signatures such that any two sets meeting the Jaccard ``threshold`` share at least one.

    The larger set's size bounds the symmetric difference of two such sets. Words are hashed into groups, so by the
    pigeonhole principle some group has at most the average number of differences, d. Each group is split into d + 3
    parts, so the sets agree on three whole parts of some group, and each combination of three parts forms a
    signature. Signatures are generated for every size that a larger matching set could have.
    """
    numerator = threshold.numerator
    denominator = threshold.denominator
    min_diff_bound, max_diff_bound = (
        f"({size}) * {2 * (denominator - numerator)} div {denominator + numerator}"
        for size in ("size(words)", f"size(words) * {denominator} div {numerator}")
    )
    num_groups = f"(differences div {_MAX_DIFFERENCES_PER_GROUP + 1} + 1)"
    scheme = f"named_struct('groups', {num_groups}, 'parts', differences div {num_groups} + {_PARTS_PER_SIGNATURE})"
    schemes = F.expr(
        f"array_distinct(transform(sequence({min_diff_bound}, {max_diff_bound}), differences -> {scheme}))"
    )
    part_hashes = F.expr(
        """transform(sequence(group * parts, group * parts + parts - 1), part ->
            aggregate(hashes, 0L, (sum, word) -> if(pmod(word, groups * parts) = part, sum ^ word, sum)))"""
    )
    part_combinations = combinations(
        range(_MAX_DIFFERENCES_PER_GROUP + _PARTS_PER_SIGNATURE), _PARTS_PER_SIGNATURE
    )
    selected_hashes = (
        F.col("part_hashes")[F.col("choice")[i]] for i in range(_PARTS_PER_SIGNATURE)
    )
    return (
        sets.select(
            *_SET_COLUMNS,
            F.transform("words", lambda word: F.xxhash64(word)).alias("hashes"),
            F.inline(schemes),
        )
        .withColumn("group", F.explode(F.sequence(F.lit(0), F.col("groups") - 1)))
        .withColumn("part_hashes", part_hashes)
        .withColumn("choice", F.explode(F.lit(list(map(list, part_combinations)))))
        .filter(F.array_max("choice") < F.col("parts"))
        .select(
            *_SET_COLUMNS,
            F.xxhash64("groups", "parts", "group", "choice", *selected_hashes).alias(
                "signature"
            ),
        )
    )


def minhash_signatures(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Generate MinHash LSH signatures, with enough bands for 97% recall at the threshold and nearly 100% above it."""
    num_bands = (
        ceil(log(_FALSE_NEGATIVE_RATE) / log(1 - threshold**_HASHES_PER_BAND))
        if threshold < 1
        else 1
    )
    min_hashes = (
        F.min(F.xxhash64("word", "band", F.lit(seed)))
        for seed in range(_HASHES_PER_BAND)
    )
    return (
        sets.select(
            *_SET_COLUMNS,
            F.explode(F.transform("words", lambda word: F.xxhash64(word))).alias(
                "word"
            ),
        )
        .withColumn("band", F.explode(F.sequence(F.lit(1), F.lit(num_bands))))
        .groupBy(*_SET_COLUMNS, "band")
        .agg(F.xxhash64(*min_hashes).alias("signature"))
        .drop("band")
    )
