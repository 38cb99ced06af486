"""Tests for generic operators against brute-force results, on both the default and skew-handling code paths."""

import math
import random
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from postingmill.operators import ordered
from postingmill.operators.as_of import join_as_of
from postingmill.operators.chains import find_roots
from postingmill.operators.components import connected_components
from postingmill.operators.overlap import find_overlapping_sets
from postingmill.operators.phrases import join_on_substring
from postingmill.operators.picking import MAX_TOP_N, scalable_top_rows
from postingmill.operators.quantiles import exact_quantiles
from postingmill.operators.skew import (
    hot_keys,
    estimate_salt_buckets,
    lookup,
    tiled_join,
)
from tests.helpers import (
    LARGE_DATA_SETTINGS,
    create_df,
    group_by_label,
    sorted_rows,
    brute_force_components,
    settings,
    collect_tuples,
)


def skewed_key(rng: random.Random) -> str | None:
    return rng.choice(
        ["hot", "hot", None, f"cold {rng.randrange(30)}", f"cold {rng.randrange(30)}"]
    )


def max_partition_size(df) -> int:
    return max(Counter(collect_tuples(df.select(F.spark_partition_id()))).values())


def test_hot_keys_flags_only_keys_above_partition_share(spark):
    df = spark.range(300_000).select(
        F.when(F.col("id") % 3 == 0, -1).otherwise(F.col("id") % 50).alias("key")
    )
    assert collect_tuples(df.filter(hot_keys(df, ["key"])).distinct()) == [(-1,)]
    assert hot_keys(df.filter("key >= 0"), ["key"]) is None
    assert hot_keys(df.limit(1_000), ["key"]) is None


def test_salt_buckets_scale_with_key_frequency(spark):
    df = spark.range(1_000_000).selectExpr(
        "CASE WHEN id % 3 = 0 THEN -1 WHEN id % 20 = 1 THEN -2 ELSE id END AS key"
    )
    with settings(spark, {"spark.sql.shuffle.partitions": "44"}):
        bucket_counts = (
            df.filter("key < 3")
            .select("key", estimate_salt_buckets(df, ["key"]))
            .distinct()
        )
        assert dict(collect_tuples(bucket_counts)) == {-1: 32, -2: 4, 2: 1}


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_matches_plain_join(spark, how):
    rng = random.Random(1)
    facts = create_df(
        spark, "key string, id int", [(skewed_key(rng), i) for i in range(300)]
    )
    dim = create_df(
        spark,
        "key string, value int",
        [("hot", 1), ("hot", 2), (None, 3), ("cold 1", 4), ("unused", 5)],
    )
    with settings(spark, LARGE_DATA_SETTINGS):
        assert sorted_rows(lookup(facts, dim, ["key"], how)) == sorted_rows(
            facts.join(dim, "key", how)
        )


def test_lookup_distributes_hot_key_across_partitions(spark):
    facts = create_df(spark, "key string, id int", [("hot", i) for i in range(4_000)])
    with settings(spark, LARGE_DATA_SETTINGS):
        assert (
            max_partition_size(
                lookup(facts, create_df(spark, "key string", [("hot",)]), ["key"])
            )
            < 2_000
        )


def test_lookup_rejects_joins_incompatible_with_salting(spark):
    ints = create_df(spark, "key int", [(1,)])
    longs = create_df(spark, "key bigint", [(1,)])
    with pytest.raises(TypeError, match="key"):
        lookup(ints, longs, ["key"])
    with pytest.raises(ValueError, match="full"):
        lookup(ints, ints, ["key"], "full")


def test_tiled_join_matches_plain_join(spark, any_size):
    left = create_df(
        spark,
        "key string, a int",
        [(key, i) for i, key in enumerate("bbbbbbllllllrox")],
    )
    right = create_df(
        spark,
        "key string, b int",
        [(key, i) for i, key in enumerate("bbbblrrrrrroyyy")],
    )
    assert sorted_rows(tiled_join(left, right, ["key"])) == sorted_rows(
        left.join(right, "key")
    )


@pytest.mark.parametrize("keys", [["key"], []])
def test_window_measures_match_sequential_computation_per_key(spark, any_size, keys):
    rng = random.Random(2)
    rows = [
        (skewed_key(rng), step, rng.randrange(99) if rng.random() < 0.1 else None)
        for step in range(400)
    ]
    partitions = defaultdict(list)
    for row in rows:
        partitions[row[0] if keys else "all"].append(row)
    expected = []
    for partition in partitions.values():
        for index, row in enumerate(partition):
            preceding = [
                value for _, _, value in partition[:index] if value is not None
            ]
            max_first_last = (
                (max(preceding), preceding[0], preceding[-1])
                if preceding
                else (None, None, None)
            )
            next_step = partition[index + 1][1] if index + 1 < len(partition) else None
            expected.append(
                (
                    *row,
                    index,
                    len(partition),
                    sum(preceding),
                    *max_first_last,
                    next_step,
                )
            )

    value = F.col("value")
    result = ordered.with_window_measures(
        create_df(
            spark, "key string, step int, value int", rng.sample(rows, len(rows))
        ),
        keys,
        ["step"],
        index=ordered.count_before(),
        size=ordered.total(F.lit(1)),
        summed=ordered.sum_before(value),
        greatest=ordered.max_before(value),
        first=ordered.first_before(value),
        last=ordered.last_before(value),
        following=ordered.next_value(F.col("step")),
    )
    assert sorted_rows(result) == sorted_rows(expected)


def test_scalable_top_rows_supports_limit_above_max_top_n(spark, any_size):
    limit = MAX_TOP_N + 5
    df = spark.range(3 * limit).withColumn("key", F.col("id") >= 3)
    expected = [(i, False, i + 1) for i in range(3)] + [
        (n + 3, True, n + 1) for n in range(limit)
    ]
    assert (
        sorted(collect_tuples(scalable_top_rows(df, ["id"], limit, ["key"])))
        == expected
    )


def test_exact_quantiles_match_nearest_rank_values(spark, any_size):
    rng = random.Random(3)
    rows = [
        (skewed_key(rng), rng.choice([None, 7, 7, rng.randrange(-50, 50)]))
        for _ in range(500)
    ]
    quantiles = {
        "low": Fraction(1, 4),
        "middle": Fraction(1, 2),
        "high": Fraction(9, 10),
    }
    expected = []
    for key in {key for key, value in rows if value is not None}:
        values = sorted(
            value for row_key, value in rows if row_key == key and value is not None
        )
        expected.append(
            (
                key,
                len(values),
                *(values[math.ceil(q * len(values)) - 1] for q in quantiles.values()),
            )
        )
    result = exact_quantiles(
        create_df(spark, "key string, value int", rows), ["key"], "value", **quantiles
    )
    assert sorted_rows(result) == sorted_rows(expected)


def test_as_of_join_selects_latest_version_at_or_before_event_time(spark, any_size):
    rng = random.Random(4)
    events = [(skewed_key(rng), rng.choice([None, *range(12)])) for _ in range(200)]
    versions = [
        (skewed_key(rng), rng.randrange(2, 10), seq, rng.choice([None, seq]))
        for seq in range(80)
    ]
    expected = []
    for key, time in events:
        candidates = (
            []
            if None in (key, time)
            else [row for row in versions if row[0] == key and row[1] <= time]
        )
        expected.append((key, time, max(candidates)[3] if candidates else None))
    joined = join_as_of(
        create_df(spark, "key string, time int", events),
        create_df(spark, "key string, time int, seq bigint, detail int", versions),
        "key",
        "time",
        "seq",
    )
    assert sorted_rows(joined) == sorted_rows(expected)


def test_substring_join_matches_each_phrase_once_per_row(spark, any_size):
    rng = random.Random(5)

    def generate_text(max_length: int) -> str:
        return "".join(rng.choices("aab ä🌍%", k=rng.randrange(max_length)))

    rows = [
        *enumerate(generate_text(30) for _ in range(80)),
        (80, None),
        (81, "b" * 5_000 + "a tail"),
    ]
    phrases = {generate_text(7) for _ in range(150)} - {""} | {"a tail"}
    matches = join_on_substring(
        create_df(spark, "id int, text string", rows),
        F.col("text"),
        create_df(spark, "phrase string", zip(phrases)),
    )
    expected = [
        (*row, phrase) for row in rows for phrase in phrases if phrase in (row[1] or "")
    ]
    assert sorted_rows(matches) == sorted_rows(expected)


def test_connected_components_on_chain_star_and_random_edges(spark, any_size):
    rng = random.Random(6)
    edges = [(f"chain {n:03}", f"chain {n + 1:03}") for n in range(120)] + [
        ("hub", f"spoke {n}") for n in range(100)
    ]
    edges += [(str(rng.randrange(90)), str(rng.randrange(90))) for _ in range(50)] + [
        ("", "\0"),
        ("self", "self"),
    ]
    labels = collect_tuples(
        connected_components(create_df(spark, "a string, b string", edges))
    )
    assert group_by_label(labels) == brute_force_components(edges)
    assert len(labels) == len(dict(labels))


def test_find_roots_returns_root_or_min_node_in_cycle(spark, any_size):
    rng = random.Random(7)
    parents = {f"chain {n:02}": f"chain {n + 1:02}" for n in range(40)}
    parents |= {f"ring {n:02}": f"ring {(n + 4) % 13:02}" for n in range(13)}
    parents |= {f"a tail {n}": f"a tail {n + 1}" for n in range(8)} | {
        "a tail 8": "ring 05",
        "self": "self",
    }
    parents |= {f"leaf {n}": "chain 20" for n in range(60)} | {
        str(n): str(rng.randrange(45)) for n in range(40)
    }
    expected = []
    for node in parents:
        path = [node]
        while path[-1] in parents and parents[path[-1]] not in path:
            path.append(parents[path[-1]])
        root = (
            min(path[path.index(parents[path[-1]]) :])
            if path[-1] in parents
            else path[-1]
        )
        expected.append((node, root, path.index(root)))
    roots = find_roots(create_df(spark, "node string, parent string", parents.items()))
    assert sorted_rows(roots) == sorted_rows(expected)


def test_find_roots_handles_cycle_requiring_many_iterations(spark):
    size = 20_000
    roots = find_roots(spark.range(size).selectExpr("id", f"(id + 1) % {size}"))
    assert sorted(collect_tuples(roots)) == [
        (node, 0, -node % size) for node in range(size)
    ]


@pytest.mark.parametrize("threshold", [Fraction(1, 10), Fraction(1, 2)])
def test_find_overlapping_sets_returns_all_pairs_meeting_jaccard_threshold(
    spark, any_size, threshold
):
    rng = random.Random(8)
    sizes = [1, 2, 5, 6, 10, 11, 30, 60, 150]
    sets = [
        {-1, *(int(rng.expovariate(1 / 60)) for _ in range(rng.choice(sizes) - 1))}
        for _ in range(36)
    ]
    sets += [sets[0], {1_000}]
    expected = []
    for a, b in combinations(
        sorted(range(len(sets)), key=lambda set_id: len(sets[set_id])), 2
    ):
        if len(sets[a] & sets[b]) >= threshold * len(sets[a] | sets[b]):
            expected.append((a, len(sets[a]), b, len(sets[b]), len(sets[a] & sets[b])))
    members = create_df(
        spark,
        "set int, item int",
        [(set_id, item) for set_id, items in enumerate(sets) for item in items],
    )
    assert sorted_rows(find_overlapping_sets(members, threshold)) == sorted_rows(
        expected
    )
