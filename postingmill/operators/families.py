"""Cluster word sets that are transitively connected as near-duplicates."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postingmill.operators.broadcasting import disable_broadcast
from postingmill.operators.components import connected_components, relabel
from postingmill.operators.picking import first_per_key
from postingmill.operators.signatures import partition_signatures
from postingmill.operators.skew import lookup, with_group_aggregates
from postingmill.operators.word_sets import (
    BUCKET_KEY,
    SUBSET_KEY,
    LongSetIndex,
    jaccard,
    explode_subset_keys,
)
from postingmill.workspace import materialize


def cluster_similar_sets(
    df: DataFrame, threshold: Fraction, max_words: int = 14
) -> DataFrame:
    """Add a ``family`` cluster label to rows with a unique ``id``, a ``block`` and sorted, distinct ``words``.

    Rows in the same block are connected if their Jaccard similarity is at least ``threshold``, and connected
    rows share a label. Clustering is exact, but generates only enough edges to connect each cluster.
    Rows without words are dropped. ``max_words`` selects the algorithm for each set and never affects the result.
    """
    non_empty = materialize(df).filter(F.size("words") > 0)
    labeled = materialize(
        with_group_aggregates(non_empty, ["block", "words"], family=F.min("id"))
    )
    distinct_sets = labeled.filter("id = family").select(
        "id", "block", "words", F.col("id").alias("owner")
    )
    edges = _build_short_set_edges(distinct_sets, threshold, max_words)
    index = LongSetIndex.build(distinct_sets, threshold, max_words)
    if index is None:
        components = connected_components(edges)
    elif index.needs_pruning():
        signature_index = index.with_signatures(
            partition_signatures(index.sets, threshold)
        )
        components = _cluster_dense_long_sets(edges, signature_index)
    else:
        components = connected_components(
            edges.union(index.compare(index.probes, index.entries).drop("similarity"))
        )
    return relabel(labeled, "family", components)


def _cluster_dense_long_sets(edges: DataFrame, index: LongSetIndex) -> DataFrame:
    """Link near-duplicate long sets to the first set in each bucket, then compare only across different clusters."""
    seed_edges = index.compare(
        index.probes, first_per_key(index.entries, BUCKET_KEY, "id")
    )
    components = connected_components(edges.union(seed_edges.drop("similarity")))
    probes, entries = (
        materialize(relabel(side, "owner", components))
        for side in (index.probes, index.entries)
    )
    cross_cluster_edges = materialize(index.compare(probes, entries).drop("similarity"))
    return (
        components
        if cross_cluster_edges.isEmpty()
        else connected_components(components.union(cross_cluster_edges))
    )


def _build_short_set_edges(
    sets: DataFrame, threshold: Fraction, max_words: int
) -> DataFrame:
    """Link each set containing a subset to the smallest set containing it, if their similarity meets the threshold.

    If two sets are similar through their intersection, both are at least as similar to the smallest set
    that contains it, so these star edges yield the same components as an all-pairs comparison.
    """
    subsets = explode_subset_keys(sets, threshold, max_words)
    hubs = (
        subsets.groupBy(*SUBSET_KEY)
        .agg(F.min(F.struct("size", "id")).alias("hub"), F.count("*").alias("holders"))
        .filter("holders > 1")
    )
    similarity = jaccard(F.col("kept"), F.col("size"), F.col("hub.size"))
    return (
        lookup(subsets, disable_broadcast(hubs), SUBSET_KEY)
        .filter((F.col("id") != F.col("hub.id")) & (similarity >= float(threshold)))
        .select("id", F.col("hub.id").alias("other"))
    )
