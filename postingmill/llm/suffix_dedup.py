"""Exact substring deduplication using a sparse suffix array built by a distributed merge sort.

See :mod:`suffix_sampling` for the definitions of window, key and lead.

1. Shuffle key hashes without the text. A suffix with a unique key cannot match, so it is filtered out early.
2. Sort the remaining suffixes into bounded-size runs in each task, resolving exact duplicates within each run.
3. Partition the runs into buckets by key, then front-code and shuffle them.
4. Merge each bucket's runs with a loser tree to get its part of the suffix array and the longest common prefix
   (LCP) lengths.
5. Mark two windows as equal if the LCP extends to their ends and their leads match back to their starts.

Hashes are used only to sample and partition suffixes; every match is verified on the actual bytes.
"""

from collections.abc import Iterable, Iterator
from itertools import groupby
from math import ceil

import numpy as np
import pyarrow as pa
import zstandard
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postingmill.llm.cuts import DocumentSpans, get_sorted_texts, document_sort_key
from postingmill.llm.suffix_runs import (
    to_byte_strings,
    common_prefix_lengths,
    front_code,
    merge_runs,
)
from postingmill.llm.suffix_sampling import (
    HEADER_DTYPE,
    POSITION_FIELDS,
    SuffixSampler,
    Suffixes,
    below,
)
from postingmill.llm.tasks import changes, map_rows, to_record_batch, iter_rows
from postingmill.operators.skew import get_min_hot_rows, get_shuffle_partitions

_SUFFIXES_PER_RUN = 100_000
_SUFFIXES_PER_BUCKET = 300_000
_SAMPLED_AT_HOT_THRESHOLD = 200
_MAX_HOT_KEYS = 1_000_000
_MAX_LENGTH = 1_000

_SPAN_DTYPE = np.dtype([*POSITION_FIELDS, ("end", "<i4")])
_SPAN_SCHEMA = "doc_id long, variant long, start int, end int"


def find_duplicate_passages(docs: DataFrame, min_length: int = 100) -> DocumentSpans:
    """Find all spans of ``text`` covered by substrings of ``min_length`` bytes that also occur earlier.

    Earlier means in a document with a smaller ``doc_id``, or at a smaller offset in the same document. Matches may
    overlap, never cross documents and are evaluated against the original input. Null texts are treated as empty,
    and texts of any length are processed in chunks. Null ids sort last. Duplicate rows count as one document and
    each gets its result; different texts with the same id are ordered by hash. Other columns are ignored, and
    empty input gives empty output.

    Hot keys that would overload a bucket, such as those in boilerplate lines, are split to reduce skew: each of
    their windows becomes a separate suffix, partitioned by a hash of the whole window.
    """
    if not 2 <= min_length <= _MAX_LENGTH:
        raise ValueError(f"min_length must be between 2 and {_MAX_LENGTH}.")
    num_partitions = get_shuffle_partitions(docs.sparkSession)
    total_bytes, ids_are_unique = docs.agg(
        F.coalesce(F.sum(F.octet_length("text")), F.lit(0)),
        F.count("*") == F.count_distinct("doc_id"),
    ).first()
    sort_key = document_sort_key(ids_are_unique)
    texts = get_sorted_texts(docs, sort_key).select(
        "doc_id", "variant", F.lit(0).alias("start"), "data"
    )

    sampler = SuffixSampler(min_length, np.empty(0, np.int64))
    expected_suffixes = 2 * total_bytes / (sampler.max_lead + 2)
    buckets = num_partitions * max(
        1, ceil(expected_suffixes / num_partitions / _SUFFIXES_PER_BUCKET)
    )
    sampler = SuffixSampler(
        min_length,
        _find_hot_keys(
            texts,
            sampler,
            max(get_min_hot_rows(docs.sparkSession), expected_suffixes / buckets),
        ),
    )

    def encode_runs(excerpts):
        for suffixes in sampler.batches(excerpts, _SUFFIXES_PER_RUN, with_bytes=True):
            yield from _encode_blocks(
                *_sort_and_deduplicate_run(suffixes, buckets), sampler, buckets
            )

    def merge_buckets(batches):
        for _, blocks in groupby(iter_rows(batches), key=lambda block: block[0]):
            yield to_record_batch(_merge_bucket(blocks, sampler))

    candidates = DocumentSpans(
        docs, sort_key, _find_candidate_spans(texts, sampler)
    ).excerpts()
    spans = (
        map_rows(
            candidates,
            encode_runs,
            "bucket int, heads binary, tails binary, leads binary, settled binary",
        )
        .repartitionById(num_partitions, F.col("bucket") % num_partitions)
        .sortWithinPartitions("bucket")
        .mapInArrow(merge_buckets, _SPAN_SCHEMA)
    )
    return DocumentSpans(docs, sort_key, spans)


def _find_hot_keys(
    texts: DataFrame, sampler: SuffixSampler, limit: float
) -> np.ndarray:
    """Return the sorted hashes of keys estimated to shuffle more than ``limit`` suffixes.

    Hot keys affect only partitioning, never the result.
    """

    def count_keys(batches):
        for suffixes in sampler.batches(
            iter_rows(batches), _SUFFIXES_PER_RUN, with_bytes=True
        ):
            run, _ = _sort_and_deduplicate_run(suffixes, buckets=1)
            yield pa.record_batch(
                list(np.unique(run.keys, return_counts=True)), names=["key", "suffixes"]
            )

    fraction = min(1.0, _SAMPLED_AT_HOT_THRESHOLD / limit)
    hot_key_rows = (
        texts.sample(fraction, seed=0)
        .mapInArrow(count_keys, "key long, suffixes long")
        .groupBy("key")
        .agg(F.sum("suffixes").alias("suffixes"))
        .filter(F.col("suffixes") > limit * fraction)
        .orderBy(F.desc("suffixes"))
        .take(_MAX_HOT_KEYS)
    )
    return np.array(sorted(row.key for row in hot_key_rows), dtype=np.int64)


def _find_candidate_spans(texts: DataFrame, sampler: SuffixSampler) -> DataFrame:
    """Return the spans of suffixes whose key hash is not unique. Each key is shuffled only once per batch."""

    def emit_keyed_spans(batches):
        for suffixes in sampler.batches(
            iter_rows(batches), _SUFFIXES_PER_RUN, with_bytes=False
        ):
            spans = _build_spans(
                suffixes.heads, suffixes.heads["lead"], suffixes.heads["length"]
            )
            keys, first_idx, counts = np.unique(
                suffixes.keys, return_index=True, return_counts=True
            )
            local_candidates = _merge_spans(np.delete(spans, first_idx[counts == 1]))
            yield to_record_batch(spans[first_idx]).append_column(
                "key", pa.array(keys)
            ).take(np.argsort(first_idx))
            yield to_record_batch(local_candidates).append_column(
                "key", pa.nulls(len(local_candidates), pa.int64())
            )

    keyed_spans = texts.mapInArrow(emit_keyed_spans, f"{_SPAN_SCHEMA}, key long")
    key_window = Window.partitionBy(
        "key", F.when(F.isnull("key"), F.hash("doc_id", "variant", "start"))
    )
    counts_df = keyed_spans.withColumn("holders", F.count("*").over(key_window))
    return counts_df.filter("key IS NULL OR holders > 1").select(*_SPAN_DTYPE.names)


def _sort_and_deduplicate_run(
    run: Suffixes, buckets: int
) -> tuple[Suffixes, np.ndarray]:
    """Return the distinct suffixes sorted by bucket and bytes, and the spans of the dropped later duplicates."""
    order = np.lexsort(
        [run.heads[name] for name in ("start", "variant", "doc_id", "lead")]
    )
    order = order[np.argsort(to_byte_strings(run.rows[order]), kind="stable")]
    run = run[order[np.argsort(run.keys[order] % buckets, kind="stable")]]
    is_first = changes(to_byte_strings(run.rows), run.heads["lead"])
    duplicates = run.heads[
        ~is_first & changes(*(run.heads[name] for name, _ in POSITION_FIELDS))
    ]
    return run[is_first], _merge_spans(
        _build_spans(duplicates, duplicates["lead"], duplicates["length"])
    )


def _encode_blocks(
    run: Suffixes, resolved_spans: np.ndarray, sampler: SuffixSampler, buckets: int
) -> Iterator[tuple]:
    """Yield one front-coded block per bucket, distributing ``resolved_spans`` evenly across the blocks."""
    headers = run.heads
    bucket_ids = run.keys % buckets
    starts = np.flatnonzero(changes(bucket_ids))
    headers["shared"], tails = front_code(
        run.rows[:, : sampler.window], headers["length"], starts
    )
    leads = run.rows[:, -sampler.max_lead :][below(headers["lead"], sampler.max_lead)]
    compress = zstandard.ZstdCompressor().compress
    for bucket, block_headers, block_tails, block_leads, spans in zip(
        bucket_ids[starts].tolist(),
        np.split(headers.view(np.uint8).reshape(len(headers), -1), starts[1:]),
        np.split(
            tails, np.cumsum(headers["length"] - headers["shared"])[starts[1:] - 1]
        ),
        np.split(leads, np.cumsum(headers["lead"])[starts[1:] - 1]),
        np.array_split(resolved_spans, len(starts)),
    ):
        # Transpose the header bytes because they compress much better in column-major order.
        yield bucket, compress(block_headers.T.tobytes()), compress(
            block_tails
        ), compress(block_leads), spans.tobytes()


def _merge_bucket(blocks: Iterable[tuple], sampler: SuffixSampler) -> np.ndarray:
    """Merge one bucket's blocks and return the spans of all its duplicate windows."""
    _, compressed_headers, tails, leads, resolved_spans = zip(*blocks)
    decompress = zstandard.ZstdDecompressor().decompress
    runs = [
        np.frombuffer(decompress(block), np.uint8).reshape(HEADER_DTYPE.itemsize, -1)
        for block in compressed_headers
    ]
    headers = np.frombuffer(np.hstack(runs).T.tobytes(), HEADER_DTYPE)
    run_sizes = [run.shape[1] for run in runs]
    order, lcps = merge_runs(
        b"".join(map(decompress, tails)),
        headers["length"],
        headers["shared"],
        run_sizes,
    )

    shares_key = lcps >= sampler.key_length
    has_match = shares_key | np.append(shares_key[1:], False)
    order, lcps = order[has_match], lcps[has_match]
    lead_bytes = np.frombuffer(
        b"".join([*map(decompress, leads), bytes(sampler.max_lead)]), np.uint8
    )
    lead_rows = sliding_window_view(lead_bytes, sampler.max_lead)[
        (np.cumsum(headers["lead"]) - headers["lead"])[order]
    ]
    duplicate_spans = _find_duplicate_windows(
        headers[order], lcps, lead_rows, sampler.window
    )
    return _merge_spans(
        np.concatenate(
            [duplicate_spans, np.frombuffer(b"".join(resolved_spans), _SPAN_DTYPE)]
        )
    )


def _find_duplicate_windows(
    headers: np.ndarray, lcps: np.ndarray, leads: np.ndarray, window_size: int
) -> np.ndarray:
    """Return the span covering each sorted suffix's duplicate windows, if it has any.

    One span per suffix is enough because its windows all contain its key and therefore overlap.
    """
    lead_order = np.argsort(to_byte_strings(leads))
    lead_lcps = common_prefix_lengths(leads[lead_order])
    lead_ranks = np.argsort(lead_order)
    position_order = np.lexsort(
        [headers[name] for name, _ in reversed(POSITION_FIELDS)]
    )
    headers, lead_ranks = headers[position_order], lead_ranks[position_order]
    positions = np.cumsum(changes(*(headers[name] for name, _ in POSITION_FIELDS)))

    min_lead = window_size - headers["length"]
    max_lead = headers["lead"].copy()
    before, after = np.zeros((2, len(headers)), np.int32)
    for lead in range(leads.shape[1] + 1):
        candidates = np.flatnonzero((min_lead <= lead) & (lead <= max_lead))
        suffix_groups = np.cumsum(lcps < window_size - lead)[position_order[candidates]]
        lead_groups = np.cumsum(lead_lcps < lead)[lead_ranks[candidates]]
        _, first_idx, group_ids = np.unique(
            suffix_groups << 32 | lead_groups, return_index=True, return_inverse=True
        )
        duplicates = candidates[
            positions[candidates] > positions[candidates[first_idx]][group_ids]
        ]
        before[duplicates], after[duplicates] = lead, np.maximum(
            after[duplicates], window_size - lead
        )
    return _build_spans(headers, before, after)[after > 0]


def _build_spans(
    headers: np.ndarray, before: np.ndarray, after: np.ndarray
) -> np.ndarray:
    spans = np.empty(len(headers), _SPAN_DTYPE)
    spans["doc_id"], spans["variant"] = headers["doc_id"], headers["variant"]
    spans["start"], spans["end"] = headers["start"] - before, headers["start"] + after
    return spans


def _merge_spans(spans: np.ndarray) -> np.ndarray:
    """Merge overlapping and adjacent spans within each document."""
    doc_keys = [spans["variant"], spans["doc_id"]]
    ends = spans["end"][np.lexsort([spans["end"], *doc_keys])]
    spans = spans[np.lexsort([spans["start"], *doc_keys])]
    is_new_span = changes(spans["doc_id"], spans["variant"]) | (
        spans["start"] > np.roll(ends, 1)
    )
    merged = spans[is_new_span]
    merged["end"] = ends[np.roll(is_new_span, -1)]
    return merged
