import re
from collections import Counter
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from postingmill.llm import queries
from postingmill.llm.corpus import read_corpus_table
from postingmill.llm.quality_rules import (
    drop_low_quality,
    evaluate_quality,
    compute_text_statistics,
)
from postingmill.llm.robust_covariance import RobustCovariance, chi_square_quantile
from tests.helpers import create_df, sorted_rows, collect_tuples
from tests.llm.texts import documents, generate_edge_case_rows, generate_text

BASE_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]
WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def reference_counts(doc_id: int | None, text: str | None) -> tuple:
    text = text or ""
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    n_repeat_words = len(
        {
            start + k
            for start, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for k in range(3)
        }
    )
    counts = (
        sum(map(len, words)),
        sum(map(text.count, "#*$%&|<>")),
        len(lines) - len(set(lines)),
        n_repeat_words,
    )
    return (
        doc_id,
        len(words),
        *counts,
        len(words) < 50 or 100 * n_repeat_words > 50 * len(words),
    )


def reference_robust_distances(points: np.ndarray) -> np.ndarray:
    """Compute robust squared Mahalanobis distances for 3D points.

    Runs minimum covariance determinant (MCD) concentration steps on exact subsets
    from multiple random starts, followed by one reweighting step.
    """

    def squared_mahalanobis(subset: np.ndarray, scale: float = 1.0) -> np.ndarray:
        centred = points - subset.mean(axis=0)
        return np.einsum(
            "ij,jk,ik->i",
            centred,
            np.linalg.inv(scale * np.cov(subset.T, bias=True)),
            centred,
        )

    subsets = []
    for seed in range(30):
        subset = np.random.default_rng(seed).permutation(points)[:5]
        for _ in range(30):
            subset = points[
                np.argsort(squared_mahalanobis(subset))[: len(points) * 3 // 4]
            ]
        subsets.append(subset)
    best_subset = min(subsets, key=lambda subset: np.linalg.det(np.cov(subset.T)))
    return squared_mahalanobis(
        points[squared_mahalanobis(best_subset, 1.609) <= 9.348], 1.0785
    )


def test_truncated_hash_collisions_are_not_counted_as_repeated_trigrams(spark):
    words_df = spark.range(400_000).select(F.col("id").cast("string").alias("word"))
    by_hash = words_df.groupBy(
        F.shiftleft(F.xxhash64("word", F.lit("b"), F.lit("c")), 31)
    )
    word_a, word_b = (
        by_hash.agg(F.collect_list("word").alias("words"))
        .filter("size(words) = 2")
        .first()
        .words
    )
    texts_df = create_df(
        spark,
        "text string",
        [
            (f"{word_a} b c {word_b} b c",),
            (f"{word_a} b c x {word_b} b c y {word_a} b c",),
        ],
    )
    assert sorted(
        collect_tuples(
            texts_df.select(compute_text_statistics(F.col("text")).n_repeat_words)
        )
    ) == [(0,), (6,)]


def test_chi_square_quantiles():
    quantiles = [
        chi_square_quantile(*case) for case in [(0.95, 1), (0.975, 3), (0.999, 6)]
    ]
    assert quantiles == pytest.approx([3.841, 9.348, 22.458], abs=1e-3)


def test_robust_distances_match_reference_under_outlier_masking(spark, any_size):
    rng, groups = np.random.default_rng(0), []
    for group in range(2):
        inliers = (
            rng.normal(size=(400, 3)) @ [[1, 0.9, 0], [0, 0.3, 0], [0, 0.2, 2]]
            + 10 * group
        )
        groups.append(
            np.vstack(
                [inliers, rng.normal(size=(80, 3)) * 0.3 + [4, -4, 0] + 10 * group]
            )
        )
    rows = [
        (group, index, point.tolist())
        for group, points in enumerate(groups)
        for index, point in enumerate(points)
    ]
    points_df = create_df(
        spark, "group long, at int, x array<double>", [*rows, (2, 0, None)]
    )
    distances_df = (
        RobustCovariance([0.01] * 3).with_distances(points_df).orderBy("group", "at")
    )
    *distances, null_point_distance = (row.distance for row in distances_df.collect())
    assert null_point_distance is None
    assert distances == pytest.approx(
        np.concatenate([reference_robust_distances(points) for points in groups]),
        rel=0.1,
        abs=0.1,
    )
    assert min(distances[400:480]) > 100


def test_counts_match_brute_force(spark):
    rng = Random(1)
    distinct_words = " ".join(f"w{i}" for i in range(50))
    rows = [
        (i, "".join(rng.choices(["a ", "b ", "#\n", "\n", "🙂\r", "<|>\t"], k=i)))
        for i in range(80)
    ]
    rows += [
        (100, distinct_words),
        (101, distinct_words[3:]),
        (102, f"{distinct_words}{' x' * 50}"),
        (103, f"{distinct_words}{' x' * 51}"),
    ]
    rows += [
        (104, generate_text(rng, 60_000)),
        (105, "again " * 60_000),
        *generate_edge_case_rows(rng),
    ]
    result = evaluate_quality(documents(spark, rows)).collect()
    assert sorted_rows(
        [tuple(row[name] for name in BASE_COLUMNS) for row in result]
    ) == sorted_rows([reference_counts(*row) for row in rows])
    assert {
        row.doc_id
        for row in result
        if row.doc_id in range(100, 106) and row.base_failed
    } == {101, 103, 105}
    assert all(
        row.kept is False and row.distance is None for row in result if row.base_failed
    )


def test_outliers_are_detected_per_source(spark):
    rng = Random(2)

    def generate_tabular_text() -> str:
        return generate_text(rng, 120).replace(" ", " | ")

    clean_rows = [
        (i, generate_text(rng, rng.randint(50, 900)), "en", "news") for i in range(60)
    ]
    clean_rows += [
        (100 + i, generate_tabular_text(), "en", "tables") for i in range(40)
    ]
    clean_rows += [
        (200 + i, generate_text(rng, 100), None, f"tiny {i}" if i else None)
        for i in range(30)
    ]
    clean_rows += [clean_rows[0]] * 30
    # Synthetic low-quality documents.
    low_quality_rows = [
        (300 + i, generate_tabular_text(), "en", "news") for i in range(6)
    ]
    low_quality_rows += [
        (310, generate_text(rng, 120).upper(), "en", "news"),
        (311, generate_tabular_text(), None, "alone"),
    ]
    low_quality_rows += [
        (100, clean_rows[60][1], "en", "news"),
        (312, None, "en", "news"),
    ]
    assert sorted_rows(
        drop_low_quality(documents(spark, clean_rows + low_quality_rows))
    ) == sorted_rows(documents(spark, clean_rows))


def test_heavily_duplicated_low_quality_documents_are_still_dropped(spark):
    rng, clean_rows, low_quality_rows = Random(3), [], []
    for source, n_duplicates, n_near_duplicates in [
        ("a third", 33, 0),
        ("four fifths", 264, 0),
        ("a third, varied", 0, 33),
    ]:
        clean_rows += [(i, generate_text(rng, 150), "en", source) for i in range(60)]
        # Synthetic low-quality documents.
        texts = [generate_text(rng, 120).replace(" ", " | ") for _ in range(6)]
        texts += [texts[0]] * n_duplicates + [
            f"{texts[0]} {generate_text(rng, 3)}" for _ in range(n_near_duplicates)
        ]
        low_quality_rows += [
            (100 + i, text, "en", source) for i, text in enumerate(texts)
        ]
    clean_rows += [(i, generate_text(rng, 150), "en", f"tiny {i}") for i in range(30)]
    low_quality_rows += [
        (i, low_quality_rows[0][1], "en", "only copies") for i in range(40)
    ]
    assert sorted_rows(
        drop_low_quality(documents(spark, clean_rows + low_quality_rows))
    ) == sorted_rows(documents(spark, clean_rows))


def test_excess_duplicate_lines_or_digits_alone_cause_rejection(spark):
    rng = Random(4)

    def generate_text_with_numbers(n_words: int, n_numbers: int) -> str:
        return " ".join(
            [
                generate_text(rng, n_words),
                *(str(rng.randint(1_000, 99_999)) for _ in range(n_numbers)),
            ]
        )

    clean_rows = [(i, generate_text(rng, rng.randint(100, 900))) for i in range(60)]
    clean_rows += [
        (100, generate_text_with_numbers(60, 6)),
        (101, generate_text(rng, 60) + "\nmore" * 2),
        (102, generate_text_with_numbers(3_000, 30)),
    ]
    clean_rows += [
        (200 + i, generate_text_with_numbers(800, 60 + 4 * i), "en", "results")
        for i in range(40)
    ]
    # Synthetic low-quality documents.
    low_quality_rows = [
        (300, generate_text_with_numbers(800, 100)),
        (301, generate_text(rng, 800).replace("\n", "\nmore\n")),
    ]
    assert sorted_rows(
        drop_low_quality(documents(spark, clean_rows + low_quality_rows))
    ) == sorted_rows(documents(spark, clean_rows))


def test_empty_input(spark):
    assert collect_tuples(evaluate_quality(documents(spark, []))) == []


def test_query_on_sample_data(spark, sample_dir):
    rows = collect_tuples(
        read_corpus_table(spark, sample_dir, "documents").select("doc_id", "text")
    )
    result_df = queries.quality_outliers(spark, sample_dir)
    assert sorted(collect_tuples(result_df.select(BASE_COLUMNS))) == sorted(
        reference_counts(*row) for row in rows
    )
    labelled_df = result_df.filter("NOT base_failed").join(
        read_corpus_table(spark, sample_dir, "labels"), "doc_id"
    )
    pass_rate_by_label = dict(
        labelled_df.selectExpr("quality", "int(kept) AS kept")
        .groupBy("quality")
        .avg("kept")
        .collect()
    )
    assert pass_rate_by_label[1] > 0.99 and pass_rate_by_label[0] < 0.05
