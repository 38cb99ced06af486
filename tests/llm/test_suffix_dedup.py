import hashlib
from itertools import groupby
from os.path import commonprefix
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from postingmill.llm import queries, suffix_dedup
from postingmill.llm.corpus import read_corpus_table
from postingmill.llm.cuts import document_sort_key
from postingmill.llm.suffix_dedup import find_duplicate_passages
from postingmill.llm.suffix_runs import front_code, merge_runs
from tests.helpers import sorted_rows, collect_tuples
from tests.llm.texts import documents, generate_edge_case_rows, generate_text


def brute_force_report(docs, length: int) -> list[tuple]:
    rows = collect_tuples(docs.select(document_sort_key(), "doc_id", "text"))
    seen, results = set(), {}
    for sort_key, doc_id, text in sorted(set(rows), key=lambda row: row[0]):
        data = (text or "").encode()
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if data[start : start + length] in seen:
                duplicate_mask[start : start + length] = b"\1" * length
            seen.add(data[start : start + length])
        kept_bytes = bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )
        results[sort_key] = (
            doc_id,
            len(data),
            sum(duplicate_mask),
            sum(key for key, _ in groupby(duplicate_mask)),
            kept_bytes,
        )
    return [results[sort_key] for sort_key, _, _ in rows]


def collect_report(docs, length: int) -> list[tuple]:
    return collect_tuples(
        find_duplicate_passages(docs, length)
        .report()
        .select("doc_id", "n_bytes", "n_removed", "n_spans", "kept")
    )


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.text("\0ab", min_size=1, max_size=6), min_size=1),
        min_size=1,
        max_size=9,
    )
)
def test_merging_front_coded_runs_returns_sorted_order_and_lcp_array(runs):
    strings = [text.encode() for run in runs for text in sorted(run)]
    run_sizes = [len(run) for run in runs]
    padded_strings = np.array(
        [list(text.ljust(6, b"\0")) for text in strings], dtype=np.uint8
    )
    lengths = np.array([len(text) for text in strings])
    prefix_lengths, tails = front_code(
        padded_strings, lengths, np.cumsum(run_sizes) - run_sizes
    )
    order, lcp_array = merge_runs(tails.tobytes(), lengths, prefix_lengths, run_sizes)
    merged = [strings[index] for index in order]
    assert merged == sorted(strings) and sorted(order) == list(range(len(strings)))
    assert lcp_array.tolist() == [
        len(commonprefix(pair)) for pair in zip([b"", *merged], merged)
    ]


@pytest.mark.parametrize("length", [2, 13, 100])
def test_matches_brute_force(spark, any_size, length):
    rng = Random(length)
    shared_passages = [generate_text(rng, 60) for _ in range(4)]

    def generate_segment() -> str:
        start = rng.randrange(200)
        excerpt = rng.choice(shared_passages)[
            start : start + rng.randint(length - 2, length + 30)
        ]
        return rng.choice(
            [
                excerpt,
                excerpt,
                generate_text(rng, 9),
                "".join(rng.choices("ab\0", k=40)),
                "xy" * 70,
            ]
        )

    rows = [
        (doc_id, "".join(generate_segment() for _ in range(5)))
        for doc_id in rng.sample(range(500), 80)
    ]
    docs = documents(
        spark,
        rows
        + generate_edge_case_rows(rng)
        + [(None, shared_passages[0]), (9007, shared_passages[1])],
    )
    assert sorted_rows(collect_report(docs, length)) == sorted_rows(
        brute_force_report(docs, length)
    )


def test_finds_duplicates_across_segment_run_and_bucket_boundaries(spark, monkeypatch):
    monkeypatch.setattr(suffix_dedup, "_SUFFIXES_PER_RUN", 1_000)
    monkeypatch.setattr(suffix_dedup, "_SUFFIXES_PER_BUCKET", 500)
    long_text = generate_text(Random(1), 30_000)
    docs = documents(
        spark,
        [
            (1, long_text + long_text[60_000:64_000]),
            (2, "z" * 150_000),
            (3, "?" + long_text[55_000:125_000]),
        ],
    )
    assert sorted_rows(collect_report(docs, 100)) == sorted_rows(
        brute_force_report(docs, 100)
    )


def test_ignores_matches_below_min_length_or_spanning_document_boundaries(spark):
    rows = [
        (1, "abcde"),
        (2, "fghij"),
        (3, "cdefg"),
        (4, "-bcde-"),
        (5, "-abcde+abcde"),
        (6, "aaaaaaa"),
    ]
    assert sorted(collect_report(documents(spark, rows), 5))[2:] == [
        (3, 5, 0, 0, b"cdefg"),
        (4, 6, 0, 0, b"-bcde-"),
        (5, 12, 10, 2, b"-+"),
        (6, 7, 6, 1, b"a"),
    ]


def test_apply_preserves_columns_and_drops_partial_utf8_characters(spark):
    # In UTF-8, ä and Ĥ both end with byte A4, and ö and ü both start with C3.
    docs = documents(
        spark, [(1, "ä12345ö"), (2, "xĤ12345üy"), (3, "12345"), (4, None), (5, "")]
    )
    deduped_df = find_duplicate_passages(docs, 5).apply()
    assert sorted(collect_tuples(deduped_df.select("doc_id", "text"))) == [
        (1, "ä12345ö"),
        (2, "xy"),
        (4, None),
        (5, ""),
    ]
    assert sorted_rows(deduped_df.drop("text")) == sorted_rows(
        docs.filter("doc_id != 3").drop("text")
    )


def test_empty_input(spark):
    assert collect_report(documents(spark, []), 100) == []


def test_query_on_sample_data(spark, sample_dir):
    expected = brute_force_report(
        read_corpus_table(spark, sample_dir, "documents"), 100
    )
    expected_hashed = [
        (*counts, hashlib.sha256(kept_bytes).hexdigest())
        for *counts, kept_bytes in expected
    ]
    assert sorted(
        collect_tuples(queries.suffix_deduplication(spark, sample_dir))
    ) == sorted(expected_hashed)
