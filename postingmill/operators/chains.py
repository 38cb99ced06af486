"""Resolve parent links to their roots, handling cycles and chains of any length."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postingmill.operators.broadcasting import fits_broadcast
from postingmill.operators.skew import lookup
from postingmill.sources.tables import overwrite_table
from postingmill.workspace import new_temp_path, materialize

# Broadcast joins need no shuffle, so each pass performs several pointer jumps.
_MAX_BROADCAST_JUMPS = 7
_PATH_OVERHEAD_BYTES = 100


def find_roots(edges: DataFrame) -> DataFrame:
    """Return the root (``top``) and the distance to it (``hops``) for each ``node`` of the (node, parent) edges.

    A node has at most one parent. The root is the first ancestor without a parent or, if the path enters a
    cycle, the cycle's minimum node. The number of passes is logarithmic in the length of the longest path.
    """
    edges = materialize(edges.toDF("node", "parent"))
    max_node_bytes = F.max(
        F.greatest(
            *(F.octet_length(F.col(name).cast("string")) for name in edges.columns)
        )
    )
    # Each pass holds one path per edge, and each path stores three node IDs.
    (size_bytes,) = edges.agg(
        F.count("*") * (3 * max_node_bytes + _PATH_OVERHEAD_BYTES)
    ).first()
    use_broadcast = fits_broadcast(edges.sparkSession, size_bytes or 0)
    resolved, cyclic = _run_pointer_jumping(edges, use_broadcast)
    if cyclic.isEmpty():
        return resolved

    # A node that is its own minimum ancestor is the root of a cycle. Removing its edge turns the cycle into a chain.
    is_cycle_root = F.col("node") == F.col("least")
    cycle_roots = cyclic.filter(is_cycle_root).select(
        "node", F.col("node").alias("top"), F.lit(0).alias("hops")
    )
    resolved_cyclic, _ = _run_pointer_jumping(
        cyclic.filter(~is_cycle_root).select("node", "parent"), use_broadcast
    )
    return resolved.unionByName(cycle_roots).unionByName(resolved_cyclic)


def _run_pointer_jumping(
    edges: DataFrame, use_broadcast: bool
) -> tuple[DataFrame, DataFrame]:
    """At least double each path's length per pass, until no path reaches a root or finds a smaller ancestor.

    Returns the paths that reached a root and those that enter a cycle, the latter with their minimum ancestor
    in ``least``.
    """
    parent = F.col("parent")
    active = edges.withColumns(
        {
            "top": parent,
            "hops": F.lit(1).cast("long"),
            "least": parent,
            "ended": F.lit(False),
        }
    )
    resolved = active.limit(0)
    while True:
        jump_table = active.unionByName(resolved).select(
            F.col("node").alias("top"),
            F.struct("top", "hops", "least", "ended").alias("onward"),
        )
        if use_broadcast:
            for _ in range(_MAX_BROADCAST_JUMPS):
                active = _extend_paths(
                    active.join(F.broadcast(jump_table), "top", "left")
                )
        else:
            active = _extend_paths(lookup(active, jump_table, ["top"], "left"))
        # A checkpoint would keep Spark's size estimate, which every self-join squares until it overflows.
        extended = overwrite_table(active, new_temp_path(edges.sparkSession, "walks"))
        paths = extended.drop("progressed")
        resolved = resolved.unionByName(paths.filter("ended"))
        active = paths.filter("NOT ended")
        if extended.filter("progressed").isEmpty():
            return resolved.select("node", "top", "hops"), active


def _extend_paths(paths: DataFrame) -> DataFrame:
    return paths.selectExpr(
        "node",
        "parent",
        "coalesce(onward.top, top) AS top",
        "hops + coalesce(onward.hops, 0) AS hops",
        "least(least, onward.least) AS least",
        "coalesce(onward.ended, true) AS ended",
        "NOT ended AND (coalesce(onward.ended, true) OR onward.least < least) AS progressed",
    )
