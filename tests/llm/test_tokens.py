import hashlib
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from postingmill.llm import queries
from postingmill.llm.byte_bpe import ByteBpe, decode_tokens, encode_texts
from postingmill.llm.corpus import read_corpus_table
from postingmill.llm.token_attribution import attribute_tokens, concat_fields
from tests.helpers import create_df, sorted_rows, collect_tuples
from tests.llm.texts import documents, generate_edge_case_rows, generate_text

SECTIONED_DOCUMENTS_SCHEMA = (
    "doc_id long, text string, parts array<struct<name: string, start: int, end: int>>"
)


@pytest.fixture(scope="module")
def in_tiny_pieces(rank_file) -> ByteBpe:
    return ByteBpe(rank_file, piece_length=3)


@settings(deadline=None, database=None, max_examples=500)
@given(st.text("  \n\n\t\r\x1c\x85\u00a0''stlreväA19.,!日本。🙂", max_size=60))
def test_chunked_encoding_matches_reference(in_tiny_pieces, plain_encoding, text):
    token_ids = in_tiny_pieces.encode(text)
    assert token_ids.tolist() == plain_encoding.encode_ordinary(text)
    assert in_tiny_pieces.decode(token_ids) == text.encode()


@pytest.mark.parametrize("unit", ["a", " ", "thereon", "日本", "7"])
def test_encodes_very_long_repeated_sequence(rank_file, plain_encoding, unit):
    text = f"Start {unit * 20_000} end"
    assert ByteBpe(rank_file).encode(text).tolist() == plain_encoding.encode_ordinary(
        text
    )


def test_round_trip(spark, plain_encoding):
    rows = [
        (1, generate_text(Random(1), 50_000)),
        (2, "<|endoftext|> is ordinary"),
        *generate_edge_case_rows(Random(2)),
    ]
    encoded_df = encode_texts(documents(spark, rows))
    expected_ids = [
        (doc_id, plain_encoding.encode_ordinary(text or "")) for doc_id, text in rows
    ]
    assert sorted_rows(encoded_df) == sorted_rows(
        [(i, len(ids), np.array(ids, "<u4").tobytes()) for i, ids in expected_ids]
    )
    assert sorted_rows(decode_tokens(encoded_df)) == sorted_rows(
        [(i, (text or "").encode()) for i, text in rows]
    )


def test_partial_character_decodes_to_raw_bytes(spark, plain_encoding):
    first_byte = np.array(
        [plain_encoding.encode_single_token(b"\xf0")], "<u4"
    ).tobytes()
    encoded_df = create_df(
        spark, "doc_id long, token_ids binary", [(1, first_byte), (2, None)]
    )
    assert sorted(collect_tuples(decode_tokens(encoded_df))) == [(1, b"\xf0"), (2, b"")]


def test_empty_input(spark):
    assert (
        collect_tuples(encode_texts(documents(spark, [])))
        == collect_tuples(attribute_tokens(documents(spark, [])))
        == []
    )


@pytest.mark.parametrize("rule", ["first", "middle", "last"])
def test_attribution_matches_brute_force(spark, plain_encoding, rule):
    rng, rows, expected = Random(3), [], []
    for doc_id in range(20):
        text = f"{generate_text(rng, 6)} 🙂鱻 information {generate_text(rng, 4)}"
        spans = [sorted(rng.choices(range(len(text) + 1), k=2)) for _ in range(8)]
        rows.append(
            (
                doc_id,
                text,
                [{"name": "part", "start": start, "end": end} for start, end in spans],
            )
        )
        char_offsets = iter(
            [index for index, character in enumerate(text) for _ in character.encode()]
        )
        token_bytes = plain_encoding.decode_tokens_bytes(
            plain_encoding.encode_ordinary(text)
        )
        token_offsets = [[next(char_offsets) for _ in token] for token in token_bytes]
        anchor_offsets = [
            {
                "first": offsets[0],
                "middle": (offsets[0] + offsets[-1]) // 2,
                "last": offsets[-1],
            }[rule]
            for offsets in token_offsets
        ]
        for start, end in spans:
            shares = [
                np.mean([start <= offset < end for offset in offsets])
                for offsets in token_offsets
            ]
            counts = sum(start <= offset < end for offset in anchor_offsets), sum(
                0 < share < 1 for share in shares
            )
            expected.append((*counts, pytest.approx(sum(shares))))
    result = attribute_tokens(
        create_df(spark, SECTIONED_DOCUMENTS_SCHEMA, rows), "parts", rule
    ).orderBy("doc_id", "section")
    assert (
        collect_tuples(result.select("n_tokens", "n_crossing", "token_share"))
        == expected
    )


def test_token_spanning_two_fields_is_attributed_to_larger_overlap(
    spark, plain_encoding
):
    assert len(plain_encoding.encode_ordinary(" information")) == 1
    rows = [
        (1, " in", "formation"),
        (2, " informat", "ion"),
        (3, " infor", "mation"),
        (4, None, " information"),
    ]
    concatenated_df = concat_fields(
        create_df(spark, "doc_id long, head string, tail string", rows),
        ["head", "tail"],
        "",
    )
    attributed_df = (
        attribute_tokens(concatenated_df, "sections")
        .filter("n_tokens = 1")
        .select("doc_id", "name", "n_crossing")
    )
    assert sorted(collect_tuples(attributed_df)) == [
        (1, "tail", 1),
        (2, "head", 1),
        (3, "head", 1),
        (4, "tail", 0),
    ]


def test_missing_sections_and_invalid_bounds(spark):
    invalid_sections = [
        None,
        {"name": "far", "start": -5, "end": 99},
        {"name": "back", "start": 2, "end": 1},
    ]
    docs_df = create_df(
        spark,
        SECTIONED_DOCUMENTS_SCHEMA,
        [(1, "a b", None), (2, "a b", invalid_sections), (3, None, [])],
    )
    result = (
        attribute_tokens(docs_df, "parts")
        .orderBy("doc_id", "section")
        .select("name", "start", "end", "n_tokens")
    )
    assert collect_tuples(result) == [
        (None, 0, 3, 2),
        (None, 0, 3, 2),
        ("far", 0, 3, 2),
        ("back", 2, 2, 0),
        (None, 0, 0, 0),
    ]


def test_paragraph_token_counts_sum_to_total_on_edge_cases(spark, plain_encoding):
    rows = [
        (1, "\nOne.\n\nTwo.\n\n"),
        (2, generate_text(Random(4), 30_000)),
        *generate_edge_case_rows(Random(5)),
    ]
    result = attribute_tokens(documents(spark, rows)).collect()
    totals = [
        (doc_id, len(plain_encoding.encode_ordinary(text or "")))
        for doc_id, text in rows
    ]
    assert [(row.start, row.end) for row in result if row.doc_id == 1] == [
        (0, 1),
        (1, 7),
        (7, 13),
    ]
    assert sorted_rows(
        [(row.doc_id, row.doc_tokens) for row in result if row.section == 0]
    ) == sorted_rows(totals)
    assert sum(row.n_tokens for row in result) == sum(total for _, total in totals)


def test_queries_on_sample_data(spark, sample_dir, plain_encoding):
    expected = []
    for doc_id, text in sorted(
        collect_tuples(
            read_corpus_table(spark, sample_dir, "documents").select("doc_id", "text")
        )
    ):
        token_ids = np.array(plain_encoding.encode_ordinary(text), "<u4")
        expected.append(
            (
                doc_id,
                len(token_ids),
                hashlib.sha256(token_ids).hexdigest(),
                hashlib.sha256(text.encode()).hexdigest(),
            )
        )
    assert (
        sorted(collect_tuples(queries.token_round_trip(spark, sample_dir))) == expected
    )
    paragraphs_df = queries.paragraph_token_counts(spark, sample_dir)
    totals_df = paragraphs_df.groupBy("doc_id").agg(
        F.sum("n_tokens"), F.sum("token_share")
    )
    assert sorted(collect_tuples(totals_df)) == [
        (doc_id, count, pytest.approx(count)) for doc_id, count, _, _ in expected
    ]
