import zlib
from collections import Counter
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from postingmill.llm import queries
from postingmill.llm.corpus import read_corpus_table
from postingmill.llm.pairwise_quality import (
    fit_bradley_terry,
    build_preference_pairs,
    rank_documents,
    score_quality,
)
from tests.helpers import create_df, collect_tuples
from tests.llm.texts import documents, generate_edge_case_rows, generate_text

LABELS_SCHEMA = "doc_id long, quality int"


def test_bradley_terry_recovers_weights_from_noisy_preferences():
    rng = np.random.default_rng(0)
    true_weights = np.array([2.0, -1.0, 0.0])
    feature_diffs = rng.normal(size=(20_000, 3))
    first_wins = rng.random(20_000) < 1 / (1 + np.exp(-feature_diffs @ true_weights))
    assert fit_bradley_terry(
        np.where(first_wins[:, None], feature_diffs, -feature_diffs)
    ) == pytest.approx(true_weights, abs=0.07)


def test_preference_pairs_are_capped_and_skip_ambiguous_labels(spark):
    labels = [(i, int(i >= 30)) for i in range(200)] + [
        (0, 1),
        (1, 0),
        (200, None),
        (None, 0),
    ]
    pairs = collect_tuples(
        build_preference_pairs(create_df(spark, LABELS_SCHEMA, labels), max_examples=50)
    )
    assert len(set(pairs)) == len(pairs) == 50 * 8
    assert {loser for _, loser in pairs} == set(range(1, 30)) and all(
        30 <= winner < 200 for winner, _ in pairs
    )


def test_ranks_unseen_documents_from_adjacent_grade_preferences(spark):
    rng = Random(1)
    # Each successive grade adds more noise to the synthetic text.
    rows = [
        (i, generate_text(rng, 200).replace(" ", " ### ", 40 * (i % 4)))
        for i in range(80)
    ]
    pairs = [(i, i + 1) for i in range(60) if i % 4 < 3] + [(None, 1), (0, 12345)]
    ranked_df = rank_documents(
        documents(spark, rows), create_df(spark, "winner long, loser long", pairs)
    )
    grades = [
        row.doc_id % 4
        for row in ranked_df.filter("doc_id >= 60")
        .orderBy(F.desc("strength"))
        .collect()
    ]
    assert grades == sorted(grades)


def test_rejects_configured_fraction_and_scores_edge_case_rows(spark, any_size):
    rng = Random(2)
    rows = [(i, generate_text(rng, 100).replace(" ", "!! ", i)) for i in range(87)]
    rows += [(100, generate_text(rng, 80_000)), *generate_edge_case_rows(rng)]
    labels_df = create_df(
        spark,
        LABELS_SCHEMA,
        [(i, int(i < 40)) for i in range(0, 87, 3)] + [(9006, 1), (9007, 1)],
    )
    scored_rows = score_quality(
        documents(spark, rows), labels_df, reject_share=0.3
    ).collect()
    assert Counter(row.doc_id for row in scored_rows) == Counter(
        doc_id for doc_id, _ in rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7)
        for row in scored_rows
    )
    assert sum(not row.predicted for row in scored_rows) == pytest.approx(30, abs=1)
    assert len({row.score for row in scored_rows if row.doc_id in (9001, 9002)}) == 1


def test_empty_inputs_and_single_class_labels(spark):
    scored_df = score_quality(
        documents(spark, [(1, "a"), (2, None)]),
        create_df(spark, LABELS_SCHEMA, [(1, 1)]),
    )
    assert collect_tuples(scored_df.select("score", "predicted")) == [(0.7, 1)] * 2
    assert (
        collect_tuples(
            score_quality(documents(spark, []), create_df(spark, LABELS_SCHEMA, []))
        )
        == []
    )


def test_query_is_accurate_on_held_out_set_without_label_leakage(
    spark, sample_dir, tmp_path
):
    docs, labels_df = (
        read_corpus_table(spark, sample_dir, name) for name in ("documents", "labels")
    )
    scored_rows = sorted(
        collect_tuples(queries.pairwise_quality_scores(spark, sample_dir))
    )
    held_out_ids = {
        doc_id
        for (doc_id,) in collect_tuples(docs.select("doc_id"))
        if zlib.crc32(b"%d" % doc_id) % 4 == 2
    }
    assert (
        len(scored_rows) == docs.count()
        and {row[0] for row in scored_rows if row[1]} == held_out_ids
    )
    true_labels = dict(collect_tuples(labels_df.select("doc_id", "quality")))
    assert (
        np.mean(
            [
                row[3] == true_labels[row[0]]
                for row in scored_rows
                if row[1] and row[0] in true_labels
            ]
        )
        > 0.97
    )

    docs.write.parquet(str(tmp_path / "documents.parquet"))
    flipped_labels = [
        (doc_id, 1 - quality if doc_id in held_out_ids else quality)
        for doc_id, quality in true_labels.items()
    ]
    create_df(spark, LABELS_SCHEMA, flipped_labels).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    assert (
        sorted(collect_tuples(queries.pairwise_quality_scores(spark, str(tmp_path))))
        == scored_rows
    )
