"""Tests for title similarity against a brute-force pairwise comparison."""

import random
import re
from collections import defaultdict
from fractions import Fraction
from itertools import combinations_with_replacement

import pytest

from postingmill.operators.families import cluster_similar_sets
from postingmill.operators.neighbours import find_nearest_sets
from postingmill.operators.signatures import partition_signatures
from postingmill.operators.skew import MIN_HOT_ROWS_SETTING
from postingmill.operators.word_sets import (
    BUCKET_KEY,
    LongSetIndex,
    max_set_size_within_budget,
)
from postingmill.search.queries import similar_internships
from tests.helpers import (
    connect_duckdb,
    create_df,
    group_by_label,
    brute_force_components,
    recording,
    settings,
    collect_tuples,
)

SETS_SCHEMA = "id bigint, block string, owner bigint, words array<string>"


def jaccard(a, b) -> float:
    return len(set(a) & set(b)) / len(set(a) | set(b)) if a and b else 0.0


def generate_near_duplicate_sets(seed: int) -> list[tuple]:
    """Generate sets of up to 17 words, mostly copies of an earlier set with a few words added or removed."""
    rng = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(30)]
    word_sets = [
        set(rng.sample(vocabulary, size)) for size in (0, 1, 3, 4, 5, 7, 9, 12, 15)
    ]
    while len(word_sets) < 130:
        word_sets.append(
            rng.choice(word_sets)
            ^ set(rng.sample(vocabulary, rng.choice([0, 0, 1, 1, 2])))
        )
    word_sets += [word_sets[3]] * 20
    blocks, owners = "aaab", [0, 0, 0, 1, 2, 3]
    return [
        (set_id, rng.choice(blocks), rng.choice(owners), sorted(words))
        for set_id, words in enumerate(word_sets)
    ]


def assert_nearest(actual: list[tuple], rows: list[tuple], count: int) -> None:
    neighbours = defaultdict(dict)
    for row_id, neighbour_id, similarity in actual:
        assert neighbour_id not in neighbours[row_id]
        neighbours[row_id][neighbour_id] = similarity
    for row_id, block, owner, words in rows:
        candidates = {
            row[0]: jaccard(words, row[3])
            for row in rows
            if row[1] == block and row[2] != owner
        }
        expected_scores = sorted(
            (score for score in candidates.values() if score >= 0.5), reverse=True
        )[:count]
        row_neighbours = neighbours.pop(row_id, {})
        assert row_neighbours.items() <= candidates.items()
        assert sorted(row_neighbours.values(), reverse=True) == expected_scores
    assert not neighbours


@pytest.fixture(params=["mostly_short", "mostly_long", "mostly_long_and_pruned"])
def max_words(request, monkeypatch) -> int:
    monkeypatch.setattr(
        LongSetIndex, "needs_pruning", lambda _: request.param.endswith("pruned")
    )
    return 12 if request.param == "mostly_short" else 4


def test_clusters_match_connected_components_of_similar_pairs(spark, max_words):
    rows = generate_near_duplicate_sets(seed=1)
    pairs = combinations_with_replacement(rows, 2)
    edges = [
        (a[0], b[0]) for a, b in pairs if a[1] == b[1] and jaccard(a[3], b[3]) >= 0.8
    ]
    clusters_df = cluster_similar_sets(
        create_df(spark, SETS_SCHEMA, rows).drop("owner"), Fraction(4, 5), max_words
    )
    assert group_by_label(
        collect_tuples(clusters_df.select("id", "family"))
    ) == brute_force_components(edges)


def test_nearest_sets_are_top_matches_from_other_owners(spark, max_words):
    rows = generate_near_duplicate_sets(seed=2)
    assert_nearest(
        collect_tuples(
            find_nearest_sets(
                create_df(spark, SETS_SCHEMA, rows), 3, Fraction(1, 2), max_words
            )
        ),
        rows,
        count=3,
    )


def long_sets_without_rare_words(count: int, changed_words: int) -> list[tuple]:
    """Generate random 15-word sets from a 300-word vocabulary. The last 100 are modified copies of the first 100."""
    rng = random.Random(count)
    vocabulary = [f"w{i}" for i in range(300)]
    samples = [rng.sample(vocabulary, 15 + changed_words) for _ in range(count - 100)]
    word_sets = [words[:15] for words in samples] + [
        words[changed_words:] for words in samples[:100]
    ]
    return [
        (set_id, "block", set_id, sorted(words))
        for set_id, words in enumerate(word_sets)
    ]


def count_last_search_candidates(compare_calls: list[tuple]) -> int:
    _, probes_df, index_df, _ = compare_calls[-1]
    candidates_df = index_df.withColumnRenamed("id", "other")
    return (
        probes_df.join(candidates_df, BUCKET_KEY)
        .filter("id != other")
        .select("id", "other")
        .distinct()
        .count()
    )


def test_similar_sets_of_any_size_share_a_partition_signature(spark):
    rng, rows = random.Random(3), []
    for pair_id in range(300):
        union = [f"{pair_id} {i}" for i in range(5 * rng.randint(1, 25))]
        num_dropped = rng.randint(0, len(union) // 5)
        rows += [
            (0, "b", pair_id, union[num_dropped:]),
            (1, "b", pair_id, union[: len(union) * 4 // 5 + num_dropped]),
        ]
    signatures_df = partition_signatures(
        create_df(spark, SETS_SCHEMA, rows), Fraction(4, 5)
    )
    assert (
        signatures_df.groupBy("owner", "signature")
        .count()
        .filter("count = 2")
        .select("owner")
        .distinct()
        .count()
        == 300
    )


def test_long_set_clustering_compares_fewer_pairs_than_input_rows(spark):
    sets_df = create_df(
        spark, SETS_SCHEMA, long_sets_without_rare_words(2_000, changed_words=1)
    ).drop("owner")
    with settings(spark, {MIN_HOT_ROWS_SETTING: "2000"}), recording(
        LongSetIndex, "compare"
    ) as compare_calls:
        clusters = group_by_label(
            collect_tuples(
                cluster_similar_sets(sets_df, Fraction(4, 5)).select("id", "family")
            )
        )
    assert {cluster for cluster in clusters if len(cluster) > 1} == {
        frozenset([n, 1_900 + n]) for n in range(100)
    }
    assert count_last_search_candidates(compare_calls) < 2_000


def test_long_set_neighbour_search_has_high_recall_at_threshold(spark):
    sets_df = create_df(
        spark, SETS_SCHEMA, long_sets_without_rare_words(1_500, changed_words=5)
    )
    with recording(LongSetIndex, "compare") as compare_calls:
        actual = set(collect_tuples(find_nearest_sets(sets_df, 5, Fraction(1, 2))))
    expected = {
        pair for n in range(100) for pair in [(n, 1_400 + n, 0.5), (1_400 + n, n, 0.5)]
    }
    assert actual <= expected and len(actual) >= 0.9 * len(expected)
    assert count_last_search_candidates(compare_calls) < 1_500


def test_max_set_size_decreases_when_subsets_exceed_budget(spark):
    def get_max_set_size(sizes: list[int]) -> int:
        sets_df = create_df(
            spark,
            "words array<string>",
            [(list(map(str, range(size))),) for size in sizes],
        )
        return max_set_size_within_budget(sets_df, Fraction(1, 2), max_words=12)

    assert get_max_set_size([5] * 99 + [12, 40]) == 12
    assert get_max_set_size([5] * 60 + [12] * 30) == 11


def test_similar_internships_returns_top_five_matches(spark, data_dir):
    internships = connect_duckdb(data_dir).sql(
        "SELECT ingest_seq, country, company, title FROM stored_jobs"
        " WHERE is_internship AND country IS NOT NULL AND company IS NOT NULL"
    )
    rows = [
        (*row, set(re.findall(r"[^\W_]{2,}", (title or "").lower())))
        for *row, title in internships.fetchall()
    ]
    result_df = similar_internships(spark, data_dir)
    assert result_df.dtypes == [
        ("ingest_seq", "bigint"),
        ("similar_seq", "bigint"),
        ("similarity", "double"),
    ]
    assert_nearest(collect_tuples(result_df), rows, count=5)
