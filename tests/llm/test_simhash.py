from itertools import combinations
from random import Random

import numpy as np
import pytest
import xxhash

from postingmill.llm import queries, simhash
from postingmill.llm.bit_slices import find_hamming_pairs
from postingmill.llm.corpus import read_corpus_table
from postingmill.llm.simhash import (
    drop_near_duplicates,
    build_fingerprint_edges,
    cluster_near_duplicates,
)
from tests.helpers import (
    create_df,
    sorted_rows,
    brute_force_components,
    recording,
    collect_tuples,
)
from tests.llm.texts import documents, generate_edge_case_rows, generate_text


def reference_fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles], dtype=np.uint64
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes & np.uint64(1 << bit)) > len(hashes)
    )


def brute_force_groups(fingerprints, radius: int) -> set[frozenset]:
    return brute_force_components(
        pair for pair in combinations(set(fingerprints), 2) if distance(*pair) <= radius
    )


def distance(left: int, right: int) -> int:
    return ((left ^ right) % 2**64).bit_count()


def brute_force_report(rows) -> list[tuple]:
    doc_fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    cluster_by_fingerprint = {
        fp: cluster
        for cluster in brute_force_groups((v for _, v in doc_fingerprints), 2)
        for fp in cluster
    }

    def get_min_doc_id(fingerprint: int) -> int | None:
        return min(
            (
                i
                for i, fp in doc_fingerprints
                if fp in cluster_by_fingerprint.get(fingerprint, {fingerprint})
                and i is not None
            ),
            default=None,
        )

    return [
        (doc_id, f"{fingerprint:016x}", get_min_doc_id(fingerprint))
        for doc_id, fingerprint in doc_fingerprints
    ]


def generate_clustered_fingerprints(
    rng: Random, count: int, max_bit_flips: int
) -> list[int]:
    centres = [rng.getrandbits(64) for _ in range(2)]
    flip_masks = (
        sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, max_bit_flips)))
        for _ in range(count)
    )
    return [rng.choice(centres) ^ mask for mask in flip_masks]


@pytest.mark.parametrize("radius", range(8))
def test_hamming_pairs_match_brute_force_within_each_bucket(radius):
    fingerprints = generate_clustered_fingerprints(Random(radius), 300, 5)
    bucket_ends = np.repeat([1, 3, 64, 65, 200, 300], [1, 2, 61, 1, 135, 100])
    actual = zip(
        *find_hamming_pairs(
            np.array(fingerprints, dtype=np.uint64), bucket_ends, radius
        )
    )
    all_pairs = combinations(range(300), 2)
    assert sorted(actual) == [
        (i, j)
        for i, j in all_pairs
        if j < bucket_ends[i] and distance(fingerprints[i], fingerprints[j]) <= radius
    ]


@pytest.mark.parametrize("max_bucket", [64, 4_096])
def test_splitting_oversized_buckets_preserves_connected_components(spark, max_bucket):
    fingerprints = {
        fp - 2**63 for fp in generate_clustered_fingerprints(Random(3), 1_500, 5)
    }
    with recording(simhash, "_finer_masks") as split_calls:
        edges_df = build_fingerprint_edges(
            create_df(spark, "fingerprint long", [(fp,) for fp in fingerprints]),
            2,
            max_bucket,
        )
    assert (len(split_calls) > 1) == (max_bucket == 64)
    assert brute_force_components(collect_tuples(edges_df)) == brute_force_groups(
        fingerprints, 2
    )


def test_matches_brute_force(spark, any_size):
    rng = Random(4)
    base_text = generate_text(rng, 1_500)
    near_duplicate_rows = [
        (i, f"{base_text} {generate_text(rng, i % 9)}") for i in range(50, 20, -1)
    ]
    other_rows = [
        (1, "Two WORDS"),
        (2, "two\twords"),
        (3, "a b c d"),
        (4, generate_text(rng, 120_000)),
        (None, base_text),
    ]
    rows = near_duplicate_rows + other_rows + generate_edge_case_rows(rng)
    expected = brute_force_report(rows)
    assert len({row[1] for row in expected}) > len({row[2] for row in expected}) + 3
    assert sorted_rows(cluster_near_duplicates(documents(spark, rows))) == sorted_rows(
        expected
    )


def test_keeps_one_row_per_cluster_and_preserves_columns(spark):
    text_a, text_b, text_c, text_d = (
        generate_text(Random(seed), 80) for seed in range(4)
    )
    rows = [
        (5, text_a),
        (3, text_a.replace(" ", "  ")),
        (None, text_a),
        (7, text_b),
        (7, text_b),
        (7, text_c),
        (8, None),
        (9, ""),
    ]
    deduped_df = drop_near_duplicates(
        documents(spark, [*rows, (None, text_d), (None, text_d)])
    )
    expected = [rows[1], (7, text_b), (7, text_c), (8, None), (None, text_d)]
    assert sorted_rows(deduped_df) == sorted_rows(documents(spark, expected))


def test_empty_input(spark):
    assert collect_tuples(cluster_near_duplicates(documents(spark, []))) == []


def test_query_on_sample_data(spark, sample_dir):
    rows = collect_tuples(
        read_corpus_table(spark, sample_dir, "documents").select("doc_id", "text")
    )
    assert sorted(collect_tuples(queries.simhash_groups(spark, sample_dir))) == sorted(
        brute_force_report(rows)
    )
