"""Connected components by iterative graph contraction."""

from itertools import count, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postingmill.operators.skew import lookup
from postingmill.workspace import materialize

# Limits the edges a task holds in memory: one million at the default Arrow batch size.
_BATCHES_PER_MERGE = 100


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of a two-column edge list with its ``component``, identified by one of its members.

    Each partition merges its edges into local groups. Groups that share a node form the edges of the next,
    smaller graph, until no edges remain. A group's representative is its member with the minimum hash. The
    hash is reseeded per level, so even a single long chain shrinks by about a third per level. Regardless of
    its degree, a node emits at most one group per million edges in a partition.
    """
    edges = edges.toDF("a", "b")
    labels_by_level = []
    for level in count():
        memberships = _merge_within_partitions(edges, level)
        groups = materialize(
            memberships.groupBy("node").agg(F.collect_set("group").alias("groups"))
        )
        labels_by_level.append(
            groups.select("node", F.array_min("groups").alias("component"))
        )
        boundary_nodes = groups.filter(F.size("groups") > 1)
        if boundary_nodes.isEmpty():
            break
        edges = boundary_nodes.select(
            F.array_min("groups").alias("a"), F.explode("groups").alias("b")
        )
        edges = edges.filter("a != b").distinct()

    labels = labels_by_level.pop()
    for level_labels in reversed(labels_by_level):
        labels = materialize(relabel(level_labels, "component", labels))
    return labels


def relabel(df: DataFrame, column: str, components: DataFrame) -> DataFrame:
    """Replace the nodes in ``column`` with their component labels. Isolated nodes are left unchanged."""
    joined = lookup(
        df,
        components.select("node", "component").toDF(column, "_label"),
        [column],
        "left",
    )
    return joined.withColumn(column, F.coalesce("_label", column)).select(*df.columns)


def _merge_within_partitions(edges: DataFrame, level: int) -> DataFrame:
    # Nested functions are pickled by value, so executors don't need this package installed.
    def merge_in_chunks(batches):
        non_empty_batches = (batch for batch in batches if batch.num_rows)
        while chunk := list(islice(non_empty_batches, _BATCHES_PER_MERGE)):
            yield from find_local_components(pa.Table.from_batches(chunk))

    def find_local_components(table):
        endpoints = pa.concat_arrays(
            table["a"].chunks + table["b"].chunks
        ).dictionary_encode()
        codes = endpoints.indices.to_numpy()
        hashes = np.empty(len(endpoints.dictionary), dtype=np.int64)
        hashes[codes] = np.concatenate(
            [table["a_hash"].to_numpy(), table["b_hash"].to_numpy()]
        )
        hash_order = np.argsort(hashes)
        nodes = endpoints.dictionary.take(hash_order)
        a, b = np.argsort(hash_order)[codes].reshape(2, -1)

        parent = np.arange(len(nodes))
        while (a != b).any():
            np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))
            while ((grandparent := parent[parent]) != parent).any():
                parent = grandparent
            a, b = parent[a], parent[b]
        yield from pa.table({"node": nodes, "group": nodes.take(parent)}).to_batches(
            max_chunksize=65_536
        )

    node_type = edges.schema["a"].dataType.simpleString()
    hash_cols = {
        f"{endpoint}_hash": F.xxhash64(F.lit(level), endpoint)
        for endpoint in ("a", "b")
    }
    # Rebalancing co-locates a node's edges, but splits skewed partitions and coalesces small ones.
    rebalanced = edges.hint("rebalance", "a").withColumns(hash_cols)
    return rebalanced.mapInArrow(
        merge_in_chunks, f"node {node_type}, group {node_type}"
    )
