"""Nearest-neighbour search over word sets."""

from collections.abc import Sequence
from dataclasses import replace
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postingmill.operators.broadcasting import disable_broadcast
from postingmill.operators.picking import top_rows
from postingmill.operators.signatures import minhash_signatures
from postingmill.operators.skew import lookup, get_shuffle_partitions
from postingmill.operators.word_sets import (
    BUCKET_KEY,
    SUBSET_KEY,
    LongSetIndex,
    max_set_size_within_budget,
    jaccard,
    explode_subset_keys,
)
from postingmill.workspace import materialize

_SET_KEY = ["block", "words"]

# A set switches to approximate search only if that eliminates more than this many candidates.
_APPROXIMATION_THRESHOLD = 100


def find_nearest_sets(
    df: DataFrame, k: int, threshold: Fraction, max_words: int = 12
) -> DataFrame:
    """Return each row's ``k`` most similar rows with the same block and a different owner.

    ``df`` has a unique ``id``, a ``block``, an ``owner`` and sorted, distinct ``words``. The result has
    ``id``, ``other`` and their Jaccard ``similarity``, which is at least ``threshold``. The top-k result is
    exact unless there are very many long sets without rare words. Those fall back to MinHash, with a false
    negative rate of at most 3%. ``max_words`` determines which search strategy is used for a set.

    The search runs on a few representative rows per distinct set. Rows with enough exact matches skip it,
    and an owner's duplicate rows reuse the results of the first one.
    """
    df = materialize(df).filter(F.size("words") > 0)
    # Each set explodes into dozens of subsets, so use all shuffle partitions even for a small input.
    sets = materialize(
        _shortlist_candidates(df, _SET_KEY, k, ["id"]).repartition(
            get_shuffle_partitions(df.sparkSession), *_SET_KEY
        )
    )
    duplicates = sets.groupBy(*_SET_KEY).agg(
        F.sort_array(F.collect_list(F.struct("id", "owner"))).alias("copies")
    )
    with_duplicates = materialize(
        lookup(df, disable_broadcast(duplicates), _SET_KEY).select(
            "id",
            F.slice(
                F.filter("copies", lambda x: x.owner != F.col("owner"))["id"], 1, k
            ).alias("twins"),
            F.get(
                F.filter("copies", lambda x: x.owner == F.col("owner"))["id"], 0
            ).alias("asker"),
        )
    )
    has_k_matches = F.size("twins") == k
    exact_matches = with_duplicates.filter(has_k_matches).select(
        "id", F.explode("twins").alias("other"), F.lit(1.0).alias("similarity")
    )
    unresolved = with_duplicates.filter(~has_k_matches).drop("twins")

    max_words = max_set_size_within_budget(sets, threshold, max_words)
    query_sets = sets.join(unresolved.filter("id = asker"), "id", "left_semi")
    neighbours = _find_short_set_neighbours(query_sets, sets, k, threshold, max_words)
    index = LongSetIndex.build(sets, threshold, max_words)
    if index is not None:
        neighbours = _refine_with_long_sets(neighbours, index, k)
    query_results = neighbours.withColumnRenamed("id", "asker")
    return exact_matches.unionByName(
        lookup(unresolved, query_results, ["asker"]).drop("asker")
    )


def _select_top_candidates(candidates: DataFrame, k: int) -> DataFrame:
    pairs = candidates.groupBy("id", "other").agg(
        F.max("similarity").alias("similarity")
    )
    return top_rows(pairs, [F.desc("similarity"), "other"], k, by=["id"]).drop(
        "position"
    )


def _shortlist_candidates(
    df: DataFrame, keys: Sequence[str], k: int, order_by: Sequence[str]
) -> DataFrame:
    """Keep enough rows per key to retain its top ``k`` after excluding any one owner."""
    per_owner = top_rows(df, order_by, k, by=[*keys, "owner"])
    return top_rows(per_owner, order_by, 2 * k, by=keys).drop("position")


def _find_short_set_neighbours(
    query_sets: DataFrame, sets: DataFrame, k: int, threshold: Fraction, max_words: int
) -> DataFrame:
    """Find neighbours by joining on subset keys, keeping the smallest (most similar) sets for each subset.

    A candidate's similarity is underestimated if the pair shares more than that subset. This is safe: it is
    outranked by the candidate for their full intersection or by the ``k`` sets that displaced it from that shortlist.
    """
    shortlist = _shortlist_candidates(
        explode_subset_keys(sets, threshold, max_words), SUBSET_KEY, k, ["size", "id"]
    )
    shortlist = shortlist.drop("kept").withColumnsRenamed(
        {"id": "other", "owner": "other_owner", "size": "other_size"}
    )
    similarity = jaccard(F.col("kept"), F.col("size"), F.col("other_size"))
    candidates = (
        lookup(
            explode_subset_keys(query_sets, threshold, max_words),
            disable_broadcast(shortlist),
            SUBSET_KEY,
        )
        .filter(
            (F.col("owner") != F.col("other_owner")) & (similarity >= float(threshold))
        )
        .select("id", "other", similarity.alias("similarity"))
    )
    # Subsets per row and candidates per subset are bounded, so one shuffle on id serves both deduplication and ranking.
    return _select_top_candidates(candidates.repartition("id"), k)


def _refine_with_long_sets(
    neighbours: DataFrame, index: LongSetIndex, k: int
) -> DataFrame:
    """Merge in long-set matches, pruning if needed with a similarity cutoff from each row's top buckets."""
    probes = index.probes
    if index.needs_pruning():
        top_probes = materialize(
            top_rows(probes, [F.desc("bound"), *BUCKET_KEY], 2 * k, by=["id"])
        )
        initial_matches = index.compare(
            top_probes,
            materialize(_shortlist_candidates(index.entries, BUCKET_KEY, k, ["id"])),
        )
        neighbours = materialize(
            _select_top_candidates(neighbours.unionByName(initial_matches), k)
        )
        cutoffs = neighbours.groupBy("id").agg(
            F.when(F.count("*") == k, F.min("similarity")).alias("bar")
        )
        remaining_probes = (
            probes.join(cutoffs, "id", "left")
            .filter("bar IS NULL OR bound > bar")
            .drop("bar")
        )
        index = replace(index, probes=materialize(remaining_probes))
        if index.needs_pruning():
            index = index.with_signatures(
                minhash_signatures(index.sets, index.threshold),
                _APPROXIMATION_THRESHOLD,
            )
    return _select_top_candidates(
        neighbours.unionByName(index.compare(index.probes, index.entries)), k
    )
