"""Two candidate generation strategies for similar word sets that avoid comparing all pairs in a block.

The input has one row per set: a unique ``id``, the ``block`` within which sets are compared, an ``owner``
whose sets need not be compared with each other, and the sorted, distinct, non-empty ``words``.

Short sets are joined on their possible intersections (:func:`explode_subset_keys`), at a cost linear in the number
of sets. Long sets have too many subsets for that and are indexed by their rarest words (:class:`LongSetIndex`),
or by signatures when even those words are common.
"""

import json
from dataclasses import dataclass, replace
from fractions import Fraction
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postingmill.operators.broadcasting import disable_broadcast
from postingmill.operators.skew import (
    estimate_salt_buckets,
    lookup,
    get_min_hot_rows,
    salted_join,
    tiled_join,
    with_group_aggregates,
)
from postingmill.workspace import materialize

# Two 64-bit hashes identify a subset of words within a block.
SUBSET_KEY = ["key_a", "key_b"]

# Groups equal-sized sets that have a word at the same position from the end, with words ordered rarest first.
BUCKET_KEY = ["block", "word", "size", "from_end"]

# Maximum number of subsets to enumerate per set, averaged over all sets.
_SUBSET_BUDGET_PER_SET = 80


def jaccard(intersection_size: Column, size_a: Column, size_b: Column) -> Column:
    """Compute Jaccard similarity from the sizes of the intersection and of both sets."""
    return intersection_size / (size_a + size_b - intersection_size)


def max_set_size_within_budget(
    sets: DataFrame, threshold: Fraction, max_words: int
) -> int:
    """Return the largest set size, at most ``max_words``, up to which subset enumeration fits the budget."""
    counts_by_size = dict(
        sets.groupBy(F.least(F.size("words"), F.lit(max_words + 1))).count().collect()
    )
    budget = _SUBSET_BUDGET_PER_SET * sum(counts_by_size.values())
    for size in range(1, max_words + 1):
        budget -= counts_by_size.get(size, 0) * len(_subset_bitmasks(size, threshold))
        if budget < 0:
            return size - 1
    return max_words


def _subset_bitmasks(size: int, threshold: Fraction) -> list[int]:
    """Return a bitmask, one bit per word, for each subset containing at least ``threshold`` of a set's words."""
    return [
        mask
        for mask in range(1, 1 << size)
        if mask.bit_count() >= ceil(threshold * size)
    ]


def explode_subset_keys(
    sets: DataFrame, threshold: Fraction, max_words: int
) -> DataFrame:
    """Explode each set of up to ``max_words`` words into the subsets containing at least ``threshold`` of them.

    Columns: ``id``, ``owner``, the set's ``size``, the subset key and the subset size, ``kept``.
    """
    masks_by_size = [_subset_bitmasks(size, threshold) for size in range(max_words + 1)]
    masks = F.get(
        F.from_json(F.lit(json.dumps(masks_by_size)), "array<array<int>>"), "size"
    )

    # Each word is hashed once per set. A subset's key is the XOR of the block hash and its word hashes.
    hash_exprs, key_exprs = [], []
    for seed, key in enumerate(SUBSET_KEY):
        hash_exprs.append(f"xxhash64({seed}, 'block', block) AS {key}")
        hash_exprs += [
            f"xxhash64({seed}, get(words, {i})) AS {key}{i}" for i in range(max_words)
        ]
        masked_hashes = [
            f"if(getbit(mask, {i}) = 1, {key}{i}, 0)" for i in range(max_words)
        ]
        key_exprs.append(f"{' ^ '.join([key, *masked_hashes])} AS {key}")
    return (
        sets.filter(F.size("words") <= max_words)
        .selectExpr("id", "owner", "size(words) AS size", *hash_exprs)
        .withColumn("mask", F.explode(masks))
        .selectExpr("id", "owner", "size", *key_exprs, "bit_count(mask) AS kept")
    )


@dataclass(frozen=True)
class LongSetIndex:
    """Prefix-filter index for pairs in which at least one set is long.

    ``entries`` is an inverted index of each set's rarer words. ``probes`` lists, for each set, the buckets
    that may contain a match, with their number of ``members`` and an upper ``bound`` on the similarity.
    Callers prune the probes they don't need before :meth:`compare` scores the bucket members.
    """

    sets: DataFrame
    threshold: Fraction
    entries: DataFrame
    probes: DataFrame

    @classmethod
    def build(
        cls, sets: DataFrame, threshold: Fraction, max_words: int
    ) -> "LongSetIndex | None":
        """Index the sets longer than ``max_words`` and their potential matches; return None if no set is that long."""
        with_size = sets.withColumn("size", F.size("words"))
        (min_long_size,) = (
            with_size.filter(F.col("size") > max_words).select(F.min("size")).first()
        )
        if min_long_size is None:
            return None
        eligible_sets = with_size.filter(
            F.col("size") >= ceil(threshold * min_long_size)
        )
        tokens = eligible_sets.select(
            "id", "owner", "block", F.explode("words").alias("word"), "size"
        )
        word_key = ["block", "word"]
        salt_buckets = estimate_salt_buckets(tokens, word_key)

        # Words absent from all long sets rank as rarest: they shorten the prefix and match nothing.
        word_counts = (
            tokens.filter(F.col("size") > max_words).groupBy(*word_key).count()
        )
        frequency_window = Window.partitionBy("id").orderBy(
            F.desc_nulls_last("count"), "word"
        )
        entries = materialize(
            salted_join(
                tokens, disable_broadcast(word_counts), word_key, salt_buckets, "left"
            )
            .withColumn("from_end", F.row_number().over(frequency_window))
            .filter(
                F.isnotnull("count")
                & (F.col("from_end") / F.col("size") >= float(threshold))
            )
            .select("id", "owner", *BUCKET_KEY)
        )

        query_entries = entries.withColumnsRenamed(
            {"size": "own_size", "from_end": "own_from_end"}
        )
        buckets = entries.groupBy(*BUCKET_KEY).agg(F.count("*").alias("members"))
        upper_bound = jaccard(
            F.least("from_end", "own_from_end"), F.col("size"), F.col("own_size")
        )
        probes = materialize(
            salted_join(query_entries, buckets, word_key, salt_buckets)
            .filter(
                (F.greatest("size", "own_size") > max_words)
                & (upper_bound >= float(threshold))
            )
            .select("id", "owner", *BUCKET_KEY, "members", upper_bound.alias("bound"))
        )
        return cls(eligible_sets, threshold, entries, probes)

    def needs_pruning(self) -> bool:
        """Return whether comparing all candidates would cost significantly more than the probes themselves."""
        num_probes, num_candidates = (
            self.probes.agg(F.count("*"), F.sum("members")).fillna(0).first()
        )
        return num_candidates > max(
            2 * num_probes, 10 * get_min_hot_rows(self.sets.sparkSession)
        )

    def with_signatures(
        self, signatures: DataFrame, min_saving: int = 0
    ) -> "LongSetIndex":
        """Switch each set to signature-based probes if that eliminates more than ``min_saving`` candidates."""
        bucket_cols = {
            "word": F.hex("signature"),
            "size": F.lit(0),
            "from_end": F.lit(0),
        }
        signature_entries = materialize(
            signatures.withColumns(bucket_cols).select(*self.entries.columns)
        )
        shared_entries = materialize(
            with_group_aggregates(
                signature_entries, BUCKET_KEY, members=F.count("*")
            ).filter("members > 1")
        )
        savings = self.probes.select("id", "members").union(
            shared_entries.select("id", -F.col("members"))
        )
        sets_to_switch = materialize(
            savings.groupBy("id").agg(F.sum("members").alias("saving"))
        )
        sets_to_switch = sets_to_switch.filter(F.col("saving") > min_saving)
        signature_probes = shared_entries.join(
            sets_to_switch, "id", "left_semi"
        ).withColumn("bound", F.lit(1.0))
        probes = materialize(
            self.probes.join(sets_to_switch, "id", "left_anti").unionByName(
                signature_probes
            )
        )
        return replace(
            self,
            entries=self.entries.unionByName(shared_entries.drop("members")),
            probes=probes,
        )

    def compare(self, probes: DataFrame, entries: DataFrame) -> DataFrame:
        """Return the (``id``, ``other``, ``similarity``) pairs with different owners that meet the threshold."""
        other_entries = entries.select(
            F.col("id").alias("other"), F.col("owner").alias("other_owner"), *BUCKET_KEY
        )
        # Join to distinct owners before members to avoid a quadratic self-join when one owner dominates a bucket.
        cross_owner_probes = tiled_join(
            probes, other_entries.drop("other").distinct(), BUCKET_KEY
        ).filter("owner != other_owner")
        pairs = materialize(
            tiled_join(cross_owner_probes, other_entries, [*BUCKET_KEY, "other_owner"])
            .select("id", "other")
            .distinct()
        )

        for id_col in ("id", "other"):
            pairs = lookup(
                pairs,
                self.sets.select("id", "words").toDF(id_col, f"{id_col}_words"),
                [id_col],
            )
        intersection_size = F.size(F.array_intersect("id_words", "other_words"))
        similarity = jaccard(
            intersection_size, F.size("id_words"), F.size("other_words")
        )
        scored = pairs.select("id", "other", similarity.alias("similarity"))
        return scored.filter(F.col("similarity") >= float(self.threshold))
