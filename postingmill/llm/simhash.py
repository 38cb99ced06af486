"""Near-duplicate clustering with SimHash fingerprints.

Identical fingerprints are deduplicated first. The rest are bucketed on subsets of their bits, chosen so that any
pair within the maximum Hamming distance shares a bucket. Pairs in each bucket are compared using bit slicing.
"""

import json
from collections.abc import Iterable, Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postingmill.llm.bit_slices import BITS, find_hamming_pairs
from postingmill.llm.corpus import (
    document_key,
    unique_column_name,
    utf8_bytes,
    exclude_by_key,
)
from postingmill.llm.tasks import map_rows
from postingmill.operators.broadcasting import broadcast_if_small, disable_broadcast
from postingmill.operators.components import connected_components
from postingmill.operators.skew import broadcast_or_lookup, lookup
from postingmill.workspace import materialize

_SEED = 42
_MAX_DISTANCE = 6
_MIN_BUCKET = 2**_MAX_DISTANCE
_SHINGLE_BATCH_SIZE = 50_000
_ROW_BATCH_SIZE = 4_096


def fingerprint(data: bytes, shingle_words: int = 3) -> int:
    """Compute a text's 64-bit SimHash as a signed integer.

    A bit is set if it is set in more than half of the shingles' XXH64 hashes. Words are split on ASCII whitespace,
    and only ASCII letters are lowercased. A text with fewer than ``shingle_words`` words forms a single shingle,
    and a text with no words has a fingerprint of zero.
    """
    words = data.lower().split()
    if not words:
        return 0
    size = min(shingle_words, len(words))
    num_shingles = len(words) - size + 1
    bit_counts = np.zeros(BITS, np.int64)
    for start in range(0, num_shingles, _SHINGLE_BATCH_SIZE):
        shingles = map(
            b" ".join,
            zip(
                *(
                    words[i : i + _SHINGLE_BATCH_SIZE]
                    for i in range(start, start + size)
                )
            ),
        )
        hashes = np.frombuffer(
            b"".join(map(xxhash.xxh64_digest, shingles, repeat(_SEED))), np.uint8
        )
        bit_counts += (
            np.unpackbits(hashes).reshape(-1, BITS).sum(axis=0, dtype=np.uint16)
        )
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles).tobytes(), "big", signed=True
    )


def cluster_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return the ``doc_id``, hex ``fingerprint`` and ``component_id`` of each row.

    Fingerprints within Hamming distance ``max_distance`` are connected, and each connected component is labeled
    with its smallest non-null id. ``component_id`` is null only if all ids in the component are null.

    Null texts and texts with no words have a fingerprint of zero and are clustered normally. Long texts are not
    truncated. Every input row, including duplicates, produces one output row. Other columns are ignored, and empty
    input gives empty output.
    """
    return _assign_clusters(docs, shingle_words, max_distance).select(
        "key.doc_id",
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        F.col("keeper.doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep exactly one row, the one with the smallest id, per cluster from :func:`cluster_near_duplicates`.

    All columns are preserved. Null ids sort last, and ties on id are broken by a hash of the text.
    """
    clusters_df = materialize(_assign_clusters(docs, shingle_words, max_distance))
    is_canonical = F.col("key") == F.col("keeper")
    duplicate_keys = materialize(
        clusters_df.filter(is_canonical)
        .groupBy("key")
        .count()
        .filter("count > 1")
        .select("key")
    )
    unique_df = exclude_by_key(
        docs,
        document_key(),
        clusters_df.filter(~is_canonical).select("key").union(duplicate_keys),
    )
    if duplicate_keys.isEmpty():
        return unique_df
    tmp_col = unique_column_name(docs, "copy")
    duplicates_df = docs.join(
        broadcast_if_small(duplicate_keys.toDF(tmp_col)),
        document_key() == F.col(tmp_col),
        "left_semi",
    )
    row_num = F.row_number().over(
        Window.partitionBy(document_key()).orderBy(
            F.xxhash64(F.struct("*").cast("string"))
        )
    )
    return unique_df.union(
        duplicates_df.withColumn(tmp_col, row_num)
        .filter(F.col(tmp_col) == 1)
        .drop(tmp_col)
    )


def build_fingerprint_edges(
    fingerprints: DataFrame, max_distance: int, max_bucket: int = 4_096
) -> DataFrame:
    """Build edges ``(a, b)`` between distinct ``fingerprint`` values.

    The edges give the same connected components as the set of all pairs within ``max_distance``. Buckets with more
    than ``max_bucket`` fingerprints are repeatedly split on their unmasked bits, without losing any pairs, until
    all fit the limit. Each task returns a spanning forest instead of every matching pair.
    """
    if not 0 <= max_distance <= _MAX_DISTANCE or max_bucket < _MIN_BUCKET:
        raise ValueError(
            f"Need 0 <= max_distance <= {_MAX_DISTANCE} and max_bucket >= {_MIN_BUCKET}."
        )
    bucket_cols = ["mask", "bits"]
    pending_df, masks, ready_df = (
        fingerprints.select("fingerprint", F.lit(0).cast("long").alias("mask")),
        [0],
        None,
    )
    while masks:
        splits_json = json.dumps(
            {mask: _finer_masks(mask, max_distance) for mask in masks}
        )
        child_masks = F.from_json(F.lit(splits_json), "map<string,array<long>>").cast(
            "map<long,array<long>>"
        )[F.col("mask")]
        bucketed_df = pending_df.select(
            "fingerprint", F.explode(child_masks).alias("mask")
        )
        if ready_df is not None:
            # Deduplicate because different parent buckets can produce the same child bucket.
            bucketed_df = bucketed_df.distinct()
        bucketed_df = bucketed_df.withColumn(
            "bits", F.col("fingerprint").bitwiseAND(F.col("mask"))
        )
        oversized_df = materialize(
            bucketed_df.groupBy(*bucket_cols)
            .count()
            .filter(F.col("count") > max_bucket)
            .select(*bucket_cols)
        )
        masks = [row.mask for row in oversized_df.select("mask").distinct().collect()]
        if masks:
            pending_df = materialize(
                broadcast_or_lookup(bucketed_df, oversized_df, bucket_cols, "left_semi")
            )
            bucketed_df = broadcast_or_lookup(
                bucketed_df, oversized_df, bucket_cols, "left_anti"
            )
        ready_df = (
            bucketed_df if ready_df is None else ready_df.unionByName(bucketed_df)
        )

    def find_edges(batches):
        for values, bucket_ends in _batch_complete_buckets(batches):
            roots = _find_component_roots(
                len(values),
                *find_hamming_pairs(values.view(np.uint64), bucket_ends, max_distance),
            )
            is_child = roots != np.arange(len(values))
            yield pa.record_batch({"a": values[roots[is_child]], "b": values[is_child]})

    sorted_df = (
        ready_df.select(*bucket_cols, "fingerprint")
        .repartition(*bucket_cols)
        .sortWithinPartitions(*bucket_cols, "fingerprint")
    )
    return sorted_df.mapInArrow(find_edges, "a long, b long")


def _assign_clusters(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's ``key`` and ``fingerprint``, with the key of its cluster's canonical row as ``keeper``."""
    if shingle_words < 1:
        raise ValueError("A shingle needs at least one word.")

    def compute_fingerprints(rows):
        return (
            (doc_id, variant, fingerprint(data, shingle_words))
            for doc_id, variant, data in rows
        )

    texts = docs.select(
        "doc_id", document_key().variant.alias("variant"), utf8_bytes().alias("data")
    )
    fingerprints = map_rows(
        texts, compute_fingerprints, "doc_id long, variant long, fingerprint long"
    )
    fingerprints = materialize(
        fingerprints.select(F.struct("doc_id", "variant").alias("key"), "fingerprint")
    )
    sort_key = F.struct(F.isnull("key.doc_id").alias("last"), "key")
    distinct_df = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min(sort_key).alias("first"))
    )

    components = disable_broadcast(
        connected_components(build_fingerprint_edges(distinct_df, max_distance))
    )
    labeled_df = materialize(
        distinct_df.join(
            components.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
        )
    )
    members = labeled_df.filter(F.isnotnull("component"))
    min_keys = disable_broadcast(
        materialize(members.groupBy("component").agg(F.min("first").alias("leader")))
    )
    canonical_keys = lookup(members, min_keys, ["component"]).selectExpr(
        "fingerprint", "leader.key AS keeper"
    )
    canonical_keys = canonical_keys.union(
        labeled_df.filter(F.isnull("component")).select("fingerprint", "first.key")
    )
    return lookup(fingerprints, disable_broadcast(canonical_keys), ["fingerprint"])


def _finer_masks(mask: int, max_distance: int) -> list[int]:
    """Split the unmasked bits into ``max_distance + 2`` blocks and extend ``mask`` with each pair of blocks.

    Fingerprints within ``max_distance`` always match on at least two blocks.
    """
    free_bits = [bit for bit in range(BITS) if not mask >> bit & 1]
    count = max_distance + 2
    # Treat the top bit as the sign bit to match Spark's signed longs.
    blocks = [
        sum(-(1 << bit) if bit == BITS - 1 else 1 << bit for bit in free_bits[i::count])
        for i in range(count)
    ]
    return [mask | left | right for left, right in combinations(blocks, 2)]


def _batch_complete_buckets(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rebatch sorted rows on bucket boundaries, yielding fingerprints and the end index of each one's bucket."""
    buffer = np.empty((0, 3), np.int64)
    for batch in batches:
        for start in range(0, batch.num_rows, _ROW_BATCH_SIZE):
            buffer = np.vstack(
                [buffer, np.column_stack(batch.slice(start, _ROW_BATCH_SIZE).columns)]
            )
            ends = np.flatnonzero((buffer[1:, :2] != buffer[:-1, :2]).any(axis=1)) + 1
            if len(ends):
                yield buffer[: ends[-1], 2].copy(), np.repeat(
                    ends, np.diff(ends, prepend=0)
                )
                buffer = buffer[ends[-1] :]
    if len(buffer):
        yield buffer[:, 2].copy(), np.full(len(buffer), len(buffer))


def _find_component_roots(count: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return the smallest index reachable from each of ``count`` nodes through the edges ``(a, b)``."""
    roots = np.arange(count)
    while (a != b).any():
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        a, b = roots[a], roots[b]
    return roots
