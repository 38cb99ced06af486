import hashlib
import re
from collections import defaultdict
from random import Random

import pytest

from postingmill.llm import queries
from postingmill.llm.corpus import read_corpus_table
from postingmill.llm.decontamination import compute_benchmark_overlap, drop_contaminated
from tests.helpers import create_df, sorted_rows, collect_tuples
from tests.llm.texts import (
    BENCHMARK_SCHEMA,
    documents,
    generate_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)


def tokenize(text: str | None) -> tuple[bytes, ...]:
    return tuple(re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower()))


def brute_force_report(rows, items) -> list[tuple]:
    ngram_index = defaultdict(set)
    for item_id, text in items:
        words = tokenize(text)
        for start in range(max(len(words) - 9, bool(words))):
            ngram_index[words[start : start + 10]].add(item_id)
    ngram_lengths = set(map(len, ngram_index))
    results = []
    for doc_id, text in rows:
        words = tokenize(text)
        matched_positions = set()
        matched_ids = set()
        for length in ngram_lengths:
            for start in range(len(words) - length + 1):
                if item_ids := ngram_index.get(words[start : start + length]):
                    matched_positions.update(range(start, start + length))
                    matched_ids |= item_ids
        results.append(
            (
                doc_id,
                len(words),
                len(matched_positions),
                sorted(map(str, matched_ids - {None})),
                bool(matched_positions),
            )
        )
    return results


@pytest.mark.parametrize("gram_words", [2, 6])
def test_matches_brute_force(spark, any_size, gram_words):
    rng = Random(gram_words)
    items = [(length, generate_text(rng, length)) for length in range(1, 25)]
    items += [
        (100, items[15][1]),
        (3, generate_text(rng, 12)),
        (None, generate_text(rng, 11)),
        (101, "ha " * 12),
        items[20],
    ]
    items += [(102, " ".join(rng.choices("xy", k=30)))]

    def sample_excerpt() -> str:
        words = rng.choice(items)[1].split()
        start = rng.choice([0, 0, rng.randrange(len(words))])
        return (
            rng.choice([" ", ", ", "_"])
            .join(words[start : start + rng.randint(8, 13)])
            .title()
        )

    rows = [
        (i, f"{sample_excerpt()} {generate_text(rng, i % 7)} {sample_excerpt()}")
        for i in range(150)
    ]
    rows += [
        (200, "HA " * 9),
        (201, "ha-" * 5_000),
        (202, " ".join(rng.choices("xy", k=3_000))),
    ]
    rows += [
        (203, f"{generate_text(rng, 60_000)} {items[23][1]}"),
        rows[0],
        (None, items[12][1]),
        *generate_edge_case_rows(rng),
    ]
    items += [(103, None), (104, "?!")]
    benchmark_df = with_conflicting_columns(create_df(spark, BENCHMARK_SCHEMA, items))
    result_df = compute_benchmark_overlap(
        documents(spark, rows), benchmark_df, gram_words=gram_words
    )
    assert sorted_rows(result_df) == sorted_rows(brute_force_report(rows, items))


def test_drop_contaminated_ignores_nine_word_overlap_and_non_ascii_case_variants_and_preserves_columns(
    spark,
):
    benchmark_df = create_df(spark, BENCHMARK_SCHEMA, [(1, "ä b c d e f g h i j k")])
    clean_rows = [
        (1, "ä b c d e f g h i"),
        (2, "Ä b c d e f g h i j"),
        (3, None),
        (4, "another text under this id"),
    ]
    result_df = drop_contaminated(
        documents(spark, [*clean_rows, (4, "So: B,C,D,E,F,G,H,I,J,K!")]), benchmark_df
    )
    assert sorted_rows(result_df) == sorted_rows(documents(spark, clean_rows))


def test_empty_inputs(spark):
    result_df = compute_benchmark_overlap(
        documents(spark, [(1, "a b")]), create_df(spark, BENCHMARK_SCHEMA, [])
    )
    assert collect_tuples(result_df) == [(1, 2, 0, [], False)]
    assert (
        collect_tuples(
            compute_benchmark_overlap(
                documents(spark, []), create_df(spark, BENCHMARK_SCHEMA, [(1, "a b")])
            )
        )
        == []
    )


def test_query_on_sample_data(spark, sample_dir):
    rows = collect_tuples(
        read_corpus_table(spark, sample_dir, "documents").select("doc_id", "text")
    )
    expected = [
        (
            *counts,
            len(item_ids),
            hashlib.sha256(",".join(item_ids).encode()).hexdigest(),
            contaminated,
        )
        for *counts, item_ids, contaminated in brute_force_report(
            rows, collect_tuples(read_corpus_table(spark, sample_dir, "benchmark"))
        )
    ]
    assert any(row[-1] for row in expected)
    assert sorted(
        collect_tuples(queries.benchmark_contamination(spark, sample_dir))
    ) == sorted(expected)
