"""Passage deduplication using content-defined chunking.

A rolling gear hash is computed over each text, and a chunk ends where the hash's top bits are zero. Boundaries depend
only on the bytes just before them, so a passage yields the same chunks at any offset and an insertion changes only
nearby chunks. The ends of a duplicate passage fall in such changed chunks, so each match is then extended byte by
byte against its first occurrence. Unlike the suffix array method, this only finds duplicates that contain a whole
chunk.
"""

from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postingmill.llm.corpus import utf8_bytes
from postingmill.llm.cuts import DocumentSpans, get_sorted_texts, document_sort_key
from postingmill.llm.tasks import (
    map_rows,
    batch_by_size,
    concat_ranges,
    to_record_batch,
    iter_rows,
)
from postingmill.operators.broadcasting import disable_broadcast
from postingmill.operators.skew import lookup
from postingmill.workspace import materialize

_HASH_BITS = 16
_GEAR_TABLE = np.array(
    [xxhash.xxh64_intdigest(bytes([byte])) % 2**_HASH_BITS for byte in range(256)],
    dtype=np.uint16,
)

_BATCH_BYTES = 4 << 20
_POSITION_COLUMNS = ["doc_id", "variant", "start"]
_ORIGIN_POSITION_COLUMNS = ["origin_id", "origin_variant", "origin_start"]
_CHUNK_DTYPE = np.dtype(
    [
        ("doc_id", "i8"),
        ("variant", "i8"),
        ("start", "i4"),
        ("end", "i4"),
        ("high", "i8"),
        ("low", "i8"),
        ("seen", "?"),
    ]
    + [("origin_id", "i8"), ("origin_variant", "i8"), ("origin_start", "i4")]
)
_SPAN_SCHEMA = "doc_id long, variant long, start int, end int"
_ORIGIN_SCHEMA = "origin_id long, origin_variant long, origin_start int"


@dataclass(frozen=True)
class Chunker:
    """A content-defined chunker. The defaults give chunks of about 43 bytes, so a 50-word passage contains several."""

    mask_bits: int = 4
    min_size: int = 16
    max_size: int = 256

    def __post_init__(self):
        if not (0 < self.mask_bits < _HASH_BITS and 0 < self.min_size <= self.max_size):
            raise ValueError(
                f"Need 0 < mask_bits < {_HASH_BITS} and 0 < min_size <= max_size."
            )

    def bounds(self, data: bytes) -> np.ndarray:
        """Return the start offset of each chunk, followed by the length of ``data``.

        A candidate boundary is skipped if it is less than ``min_size`` bytes after the previous candidate. Measuring
        from that candidate rather than the last accepted boundary keeps the decision local. Oversized chunks are
        split every ``max_size`` bytes.
        """
        bounds = self._content_bounds(data)
        counts = -(-np.diff(bounds) // self.max_size)
        if (counts == 1).all():
            return bounds
        return np.append(
            np.repeat(bounds[:-1], counts)
            + concat_ranges(0 * counts, counts) * self.max_size,
            len(data),
        )

    def surroundings(
        self, data: bytes, spans: Iterable[tuple[int, int]]
    ) -> Iterator[tuple[bytes, bytes]]:
        """Yield the context bytes before and after each span.

        Each side covers a whole chunk plus the bytes that determine its boundaries. A text that matches an entire
        side also contains that chunk, so a separate match continues from there.
        """
        bounds = self._content_bounds(data).tolist()
        lookback = _HASH_BITS + self.min_size
        for start, end in spans:
            context_start = bounds[max(bisect_left(bounds, start) - 1, 0)] - lookback
            context_end = (
                bounds[min(bisect_right(bounds, end + lookback), len(bounds) - 1)] + 1
            )
            yield data[max(context_start, 0) : start], data[end:context_end]

    def _content_bounds(self, data: bytes) -> np.ndarray:
        candidates = (
            np.flatnonzero(
                compute_gear_hashes(data)[:-1] >> (_HASH_BITS - self.mask_bits) == 0
            )
            + 1
        )
        boundaries = candidates[np.diff(candidates, prepend=0) >= self.min_size]
        return np.concatenate([[0], boundaries, [len(data)]])


def compute_gear_hashes(data: bytes) -> np.ndarray:
    """Compute the rolling hash ``hash = (hash << 1) + gear[byte]`` after each byte. Older bytes are shifted out."""
    hashes = _GEAR_TABLE.take(np.frombuffer(data, np.uint8))
    step = 1
    while step < _HASH_BITS:
        hashes[step:] += hashes[:-step] << step
        step *= 2
    return hashes


def find_duplicate_chunks(
    docs: DataFrame, chunker: Chunker = Chunker(), min_run: int = 100
) -> DocumentSpans:
    """Find the chunks of ``text`` whose 128-bit digest occurs earlier, ordered by ``doc_id`` and then offset.

    Each match is extended into adjacent chunks while the bytes equal those around its first occurrence. Only runs of
    matches with at least ``min_run`` bytes are removed, which preserves common phrases. Null texts are treated as
    empty, and long texts are chunked in full. Null ids sort last. Duplicate rows count as one document and each
    receives its result; different texts with the same id are ordered by hash. Other columns are ignored, and empty
    input produces empty output.

    To limit skew, duplicates within a batch of a few megabytes are resolved before the shuffle and their keys are
    salted, so a hot digest's partition receives only one row per batch.
    """

    def chunk_partition(record_batches):
        for batch in batch_by_size(
            iter_rows(record_batches), lambda row: len(row[2]), _BATCH_BYTES
        ):
            yield to_record_batch(_mark_local_duplicates(_chunk_texts(batch, chunker)))

    sort_key = document_sort_key()
    texts = get_sorted_texts(docs.filter(F.col("text") != ""), sort_key)
    chunks = texts.mapInArrow(
        chunk_partition,
        f"{_SPAN_SCHEMA}, high long, low long, seen boolean, {_ORIGIN_SCHEMA}",
    )
    matches = materialize(_merge_adjacent_matches(_match_to_first_occurrence(chunks)))
    return DocumentSpans(
        docs, sort_key, _extend_matches(matches, docs, sort_key, chunker), min_run
    )


def _match_to_first_occurrence(chunks: DataFrame) -> DataFrame:
    """Return the duplicate chunks, each with the position of its first occurrence in the corpus as its origin."""
    seen = F.col("seen")
    position = F.struct(*_POSITION_COLUMNS)
    origin = F.col("origin")
    salted = chunks.withColumn(
        "high", F.when(seen, F.xxhash64(*_POSITION_COLUMNS)).otherwise(F.col("high"))
    )
    local_origin = F.struct(
        *(
            F.col(column).alias(name)
            for column, name in zip(_ORIGIN_POSITION_COLUMNS, _POSITION_COLUMNS)
        )
    )
    global_origin = F.min(position).over(Window.partitionBy("high", "low"))
    duplicates = salted.select(
        *_POSITION_COLUMNS,
        "end",
        "seen",
        F.when(seen, local_origin).otherwise(global_origin).alias("origin"),
    )
    duplicates = materialize(duplicates.filter(origin != position))

    # A batch-local duplicate points to the first occurrence in its batch, which may itself have an earlier origin.
    origin_map = (
        duplicates.filter(~seen)
        .select(position.alias("origin"), origin.alias("first"))
        .dropDuplicates(["origin"])
    )
    local_duplicates = duplicates.filter(seen).join(
        disable_broadcast(origin_map), "origin", "left"
    )
    local_duplicates = local_duplicates.withColumn(
        "origin", F.coalesce("first", "origin")
    ).drop("first")
    origin_columns = (
        origin[name].alias(column)
        for column, name in zip(_ORIGIN_POSITION_COLUMNS, _POSITION_COLUMNS)
    )
    return (
        duplicates.filter(~seen)
        .unionByName(local_duplicates)
        .select(*_POSITION_COLUMNS, "end", *origin_columns)
    )


def _merge_adjacent_matches(duplicates: DataFrame) -> DataFrame:
    """Merge consecutive chunks whose origins are also consecutive into a single match with its ``length``."""
    alignment_keys = ["doc_id", "variant", "origin_id", "origin_variant", "shift"]
    window = Window.partitionBy(*alignment_keys).orderBy("start")
    start = F.col("start")
    return (
        duplicates.withColumn("shift", F.col("origin_start") - start)
        .withColumn(
            "opening", F.when(~start.eqNullSafe(F.lag("end").over(window)), start)
        )
        .withColumn("opening", F.max("opening").over(window))
        .groupBy(*alignment_keys, F.col("opening").alias("start"))
        .agg(F.max("end").alias("end"))
        .withColumns(
            {"origin_start": start + F.col("shift"), "length": F.col("end") - start}
        )
        .select(*_POSITION_COLUMNS, *_ORIGIN_POSITION_COLUMNS, "length")
    )


def _extend_matches(
    matches: DataFrame, docs: DataFrame, sort_key: Column, chunker: Chunker
) -> DataFrame:
    """Extend each match in both directions while its bytes equal the origin's, and return the resulting spans.

    Only the origin's context bytes are shuffled to each match, not its full text.
    """

    def join_texts(df: DataFrame) -> DataFrame:
        items = F.collect_list(F.struct(*df.drop("doc_id", "variant").columns)).alias(
            "items"
        )
        items_by_doc = df.groupBy(F.struct("doc_id", "variant").alias("owner")).agg(
            items
        )
        joined = docs.select("doc_id", "text").join(
            disable_broadcast(items_by_doc), sort_key == F.col("owner")
        )
        return joined.select("owner.*", utf8_bytes().alias("data"), "items")

    def extract_contexts(rows):
        for doc_id, variant, data, items in rows:
            spans = [(item["start"], item["start"] + item["length"]) for item in items]
            for (start, end), context in zip(spans, chunker.surroundings(data, spans)):
                yield doc_id, variant, start, end - start, *context

    def extend_spans(rows):
        for doc_id, variant, data, items in rows:
            for item in items:
                start = item["start"]
                end = item["start"] + item["length"]
                before = item["before"]
                after = item["after"]
                start -= _common_prefix_length(
                    data[max(start - len(before), 0) : start][::-1], before[::-1]
                )
                yield doc_id, variant, start, end + _common_prefix_length(
                    data[end : end + len(after)], after
                )

    join_keys = [*_ORIGIN_POSITION_COLUMNS, "length"]
    origins = join_texts(
        matches.select(join_keys).distinct().toDF(*_POSITION_COLUMNS, "length")
    )
    contexts = map_rows(
        origins,
        extract_contexts,
        f"{_ORIGIN_SCHEMA}, length int, before binary, after binary",
    )
    with_context = lookup(matches, disable_broadcast(contexts), join_keys).select(
        *_POSITION_COLUMNS, "length", "before", "after"
    )
    return map_rows(join_texts(with_context), extend_spans, _SPAN_SCHEMA)


def _common_prefix_length(left: bytes, right: bytes) -> int:
    return next(
        (i for i, (a, b) in enumerate(zip(left, right)) if a != b),
        min(len(left), len(right)),
    )


def _chunk_texts(rows: Iterable[tuple], chunker: Chunker) -> np.ndarray:
    doc_ids, variants, texts = zip(*rows)
    bounds = [chunker.bounds(text) for text in texts]
    counts = [len(offsets) - 1 for offsets in bounds]
    digest = xxhash.xxh3_128_digest
    digests = [
        digest(text[start:end])
        for text, offsets in zip(texts, bounds)
        for start, end in pairwise(offsets.tolist())
    ]
    chunks = np.zeros(len(digests), _CHUNK_DTYPE)
    chunks["doc_id"], chunks["variant"] = np.repeat(doc_ids, counts), np.repeat(
        variants, counts
    )
    chunks["start"] = np.concatenate([offsets[:-1] for offsets in bounds])
    chunks["end"] = np.concatenate([offsets[1:] for offsets in bounds])
    chunks["high"], chunks["low"] = (
        np.frombuffer(b"".join(digests), "<i8").reshape(-1, 2).T
    )
    return chunks


def _mark_local_duplicates(chunks: np.ndarray) -> np.ndarray:
    digest_fields = ["high", "low"]
    order = np.lexsort(
        [chunks[name] for name in reversed(digest_fields + _POSITION_COLUMNS)]
    )
    ordered = chunks[order]
    same_digest = ordered[digest_fields][1:] == ordered[digest_fields][:-1]
    duplicate_indexes = order[1:][same_digest]
    first_indexes = np.maximum.accumulate(
        np.where(same_digest, 0, np.arange(1, len(order)))
    )[same_digest]
    chunks["seen"][duplicate_indexes] = True
    for column, name in zip(_ORIGIN_POSITION_COLUMNS, _POSITION_COLUMNS):
        chunks[column][duplicate_indexes] = ordered[name][first_indexes]
    return np.delete(
        chunks,
        order[1:][
            same_digest
            & (ordered[_POSITION_COLUMNS][1:] == ordered[_POSITION_COLUMNS][:-1])
        ],
    )
