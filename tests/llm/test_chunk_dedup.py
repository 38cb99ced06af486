import re
from itertools import pairwise
from random import Random

import pytest

from postingmill.llm import chunk_dedup, queries
from postingmill.llm.chunk_dedup import Chunker, find_duplicate_chunks
from postingmill.llm.corpus import read_corpus_table
from postingmill.llm.cuts import document_sort_key
from tests.helpers import sorted_rows, collect_tuples
from tests.llm.texts import documents, generate_edge_case_rows, generate_text

GEAR = chunk_dedup._GEAR_TABLE.tolist()


def reference_chunks(data: bytes) -> list[bytes]:
    boundaries = [0]
    rolling_hash = 0
    last_candidate = 0
    for end, byte in enumerate(data, 1):
        rolling_hash = ((rolling_hash << 1) + GEAR[byte]) % 2**16
        is_candidate = rolling_hash >> 12 == 0
        if (
            (is_candidate and end - last_candidate >= 16)
            or end - boundaries[-1] == 256
            or end == len(data)
        ):
            boundaries.append(end)
        last_candidate = end if is_candidate else last_candidate
    return [data[start:end] for start, end in pairwise(boundaries)]


def brute_force_report(docs) -> list[tuple]:
    rows = collect_tuples(docs.select(document_sort_key(), "doc_id", "text"))
    first_occurrences, results = {}, {}
    for sort_key, doc_id, text in sorted(set(rows), key=lambda row: row[0]):
        data, offset = (text or "").encode(), 0
        mask, match_ends = ["."] * len(data), {}
        for chunk in reference_chunks(data):
            source_key, source_data, source_offset = first_occurrences.setdefault(
                chunk, (sort_key, data, offset)
            )
            start, end, shift = offset, offset, source_offset - offset
            if (source_key, source_offset) != (sort_key, offset) and match_ends.get(
                (source_key, shift), 0
            ) <= offset:
                while (
                    min(start, start + shift) > 0
                    and data[start - 1] == source_data[start + shift - 1]
                ):
                    start -= 1
                while (
                    end < min(len(data), len(source_data) - shift)
                    and data[end] == source_data[end + shift]
                ):
                    end += 1
                mask[start:end], match_ends[source_key, shift] = (
                    "x" * (end - start),
                    end,
                )
            offset += len(chunk)
        bounds = [
            0,
            *(
                bound
                for run in re.finditer("x{100,}", "".join(mask))
                for bound in run.span()
            ),
            len(data),
        ]
        kept_segments = [
            data[start:end] for start, end in zip(bounds[::2], bounds[1::2])
        ]
        deduped_text = "".join(
            segment.decode(errors="ignore") for segment in kept_segments
        )
        results[sort_key] = (
            doc_id,
            len(data),
            len(data) - sum(map(len, kept_segments)),
            len(kept_segments) - 1,
            deduped_text,
        )
    return [results[sort_key] for sort_key, _, _ in rows]


def collect_report(docs) -> list[tuple]:
    return collect_tuples(
        find_duplicate_chunks(docs)
        .report()
        .select("doc_id", "n_bytes", "n_removed", "n_spans", "text")
    )


@pytest.mark.parametrize(
    "text", ["", "a", "ab" * 900, generate_text(Random(0), 3_000)], ids=len
)
def test_chunk_boundaries_match_reference_rolling_hash(text):
    data = text.encode()
    assert [
        data[start:end] for start, end in pairwise(Chunker().bounds(data))
    ] == reference_chunks(data)


def test_insertion_changes_only_nearby_chunks():
    data = generate_text(Random(1), 2_000).encode()
    shifted = b"New start. " + data[:5_000] + b"inserted" + data[5_000:]
    before, after = (
        {text[a:b] for a, b in pairwise(Chunker().bounds(text))}
        for text in (data, shifted)
    )
    assert len(before) > 200 and len(before - after) <= 4


def test_matches_brute_force_and_detects_shifted_duplicates(spark, any_size):
    rng = Random(2)
    passages = [generate_text(rng, 51) for _ in range(10)]
    overlapping_rows = [
        (i, f"{generate_text(rng, i + 5)} {passages[i % 10]} {generate_text(rng, 30)}")
        for i in range(40)
    ]
    unique_rows = [(i, generate_text(rng, 300)) for i in range(40, 60)]
    long_text = generate_text(rng, 40_000)
    docs = documents(
        spark,
        overlapping_rows
        + unique_rows
        + [(100, long_text + long_text)]
        + generate_edge_case_rows(rng),
    )
    result = collect_report(docs)
    assert sorted_rows(result) == sorted_rows(brute_force_report(docs))
    assert {doc_id for doc_id, _, n_removed, _, _ in result if n_removed} == {
        *range(10, 40),
        100,
    }


def test_short_duplicate_containing_a_full_chunk_is_removed_entirely(spark):
    rng, rows, expected = Random(3), [], {}
    for i in range(100):
        passage = generate_text(rng, 25)
        first = f"{generate_text(rng, 20)}[{passage}]{generate_text(rng, 20)}"
        prefix = generate_text(rng, 20)
        suffix = generate_text(rng, 20)
        second = f"{prefix}({passage}){suffix}"
        rows += [(i, first), (100 + i, second)]
        if set(reference_chunks(first.encode())) & set(
            reference_chunks(second.encode())
        ):
            expected[100 + i] = f"{prefix}(){suffix}"
    assert len(expected) > 80
    assert {
        doc_id: text
        for doc_id, _, n_removed, _, text in collect_report(documents(spark, rows))
        if n_removed
    } == expected


def test_empty_input(spark):
    assert collect_report(documents(spark, [])) == []


def test_query_on_sample_data(spark, sample_dir):
    expected = brute_force_report(read_corpus_table(spark, sample_dir, "documents"))
    assert sorted(
        collect_tuples(queries.chunk_deduplication(spark, sample_dir))
    ) == sorted(expected)
