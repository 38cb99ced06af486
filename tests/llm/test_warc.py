import base64
import gzip
import hashlib
import zlib
from random import Random

import pytest

from postingmill.llm import queries
from postingmill.llm.corpus import read_corpus_table
from postingmill.llm.warc import read_archives, resolve_revisits, write_archives
from postingmill.llm.warc_format import (
    RESPONSE_HEAD,
    MalformedRecordError,
    encode_chunked,
    extract_http_payload,
    record,
    serialize_segments,
)
from tests.helpers import create_df, sorted_rows, settings, collect_tuples
from tests.llm.texts import PAGES_SCHEMA, generate_text, with_conflicting_columns

SUMMARY_COLUMNS = [
    "page_id",
    "payload_bytes",
    "payload_digest",
    "record_type",
    "refers_to",
]


def expected_records(pages, min_bytes: int = 0) -> list[tuple]:
    records = []
    for page_id, _, html in pages:
        payload = (html or "").encode()
        canonical_id = max(
            (
                i
                for i, _, other_html in pages
                if (other_html or "") == (html or "") and i is not None
            ),
            default=None,
        )
        type_and_ref = (
            ("response", None)
            if canonical_id in (page_id, None) or len(payload) < min_bytes
            else ("revisit", canonical_id)
        )
        records.append(
            (
                page_id,
                len(payload),
                base64.b32encode(hashlib.sha1(payload).digest()).decode(),
                *type_and_ref,
            )
        )
    return records


def response(
    name: str,
    body: bytes = encode_chunked(b"0123456789" * 9, 7),
    size: int = 100,
    **more: str,
) -> list[bytes]:
    headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": name,
        "Content-Type": "application/http",
        **more,
    }
    return list(serialize_segments(headers, RESPONSE_HEAD + body, size))


@pytest.mark.parametrize("min_bytes", [0, 5])
def test_round_trip(spark, any_size, tmp_path, min_bytes):
    long_text = generate_text(Random(1), 50_000)
    framing_text = "0\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n\0ä🙂"
    pages = [
        (1, "http://a.example/", long_text),
        (7, "http://a.example/ü x\r\nEvil: 1", long_text),
        (3, None, long_text),
    ]
    pages += [(4, "", None), (5, "u", ""), (None, "u", ""), (None, "u", "only null")]
    pages += [(8, "u", "tiny"), (9, "u", "tiny"), (-6, "u", "same id")] + [
        (-6, "u", framing_text * 40)
    ] * 2
    pages_df = with_conflicting_columns(create_df(spark, PAGES_SCHEMA, pages))
    path = str(tmp_path / "archives")
    write_archives(pages_df, path, min_bytes, segment_bytes=500, chunk_bytes=77)

    records_df = read_archives(spark, path)
    resolved_df = resolve_revisits(records_df)
    assert sorted_rows(resolved_df.select(SUMMARY_COLUMNS)) == sorted_rows(
        expected_records(pages, min_bytes)
    )
    assert resolved_df.filter("problem IS NOT NULL").isEmpty()
    (reassembled,) = records_df.filter("page_id = 7").collect()
    assert (reassembled.payload.decode(), reassembled.url) == (
        long_text,
        "http://a.example/%C3%BC%20x%0D%0AEvil:%201",
    )
    assert reassembled.n_segments > 500


def test_writes_one_gzip_member_per_record(spark, tmp_path):
    write_archives(
        create_df(spark, PAGES_SCHEMA, [(1, "u", "x" * 250)]).coalesce(1),
        str(tmp_path / "out"),
        segment_bytes=150,
    )
    (archive,) = (tmp_path / "out").glob("part-*.warc.gz")
    remaining, members = archive.read_bytes(), []
    while remaining:
        decompressor = zlib.decompressobj(31)
        members.append(decompressor.decompress(remaining))
        remaining = decompressor.unused_data
    assert all(
        member.startswith(b"WARC/1.1\r\n") and member.endswith(b"\r\n\r\n")
        for member in members
    )
    assert [b"WARC-Type: continuation" in member for member in members] == [
        False,
        True,
        True,
    ]
    assert [b"WARC-Segment-Total-Length" in member for member in members] == [
        False,
        False,
        True,
    ]


def test_reassembles_segments_across_files_and_reports_corruption(spark, tmp_path):
    # These archives are intentionally corrupted.
    valid, missing_middle, missing_last, wrong_length = map(
        response, ["sound", "gap", "endless", "short"]
    )
    wrong_length[-1] = wrong_length[-1].replace(b"Total-Length: ", b"Total-Length: 1")
    other_records = [
        *response("framing", b"5\r\nabc\r\n0\r\n\r\n", 999),
        *response("digest", size=999, **{"WARC-Payload-Digest": "sha1:" + "A" * 32}),
        record(
            {
                "WARC-Type": "revisit",
                "WARC-Record-ID": "orphan",
                "WARC-Refers-To": "gap",
            },
            b"",
        ),
        record({"WARC-Type": "\r\n resource", "warc-record-id": "plain"}, b"no HTTP"),
    ]
    (tmp_path / "a.warc").write_bytes(
        b"".join(
            [
                valid[2],
                missing_middle[0],
                *wrong_length,
                valid[1],
                *other_records,
                valid[0][:-9],
            ]
        )
    )
    (tmp_path / "b.warc.gz").write_bytes(
        gzip.compress(
            b"".join([missing_middle[2], *missing_last[:2], valid[1], valid[0]])
        )
    )
    result = resolve_revisits(read_archives(spark, str(tmp_path))).select(
        "record_id", "payload_bytes", "problem"
    )
    assert sorted_rows(result) == sorted_rows(
        [
            ("sound", 90, None),
            ("plain", 7, None),
            ("gap", None, "missing_segment"),
            ("endless", None, "missing_segment"),
            ("short", None, "wrong_total_length"),
            ("framing", None, "bad_chunking"),
            ("digest", None, "wrong_digest"),
            ("orphan", None, "missing_response"),
            (None, None, "truncated"),
        ]
    )


def test_streaming_large_gzip_files_matches_whole_file_read(spark, tmp_path):
    rng = Random(2)
    bodies = {
        f"r{i}": rng.randbytes(3_000) + b"\r\n\r\nWARC/1.1\r\nWARWARC/WARC/" * (i % 3)
        for i in range(200)
    }
    segments = [
        segment
        for record_id, body in bodies.items()
        for segment in response(record_id, encode_chunked(body, 700), 3_130)
    ]
    for index, file_segments in enumerate(
        [segments[:2], segments[2:150], segments[150:]]
    ):
        (tmp_path / f"{index}.warc.gz").write_bytes(
            b"".join(map(gzip.compress, file_segments))
        )
    (tmp_path / "plain.warc").write_bytes(
        b"".join(response("plain", encode_chunked(b"x" * 20_000, 700), 9_000))
    )

    limits = {
        "spark.sql.sources.binaryFile.maxLength": "50000",
        "spark.sql.files.maxPartitionBytes": "4096",
    }
    with settings(spark, limits):
        streamed = (
            read_archives(spark, str(tmp_path), max_whole_bytes=10_000)
            .orderBy("record_id")
            .collect()
        )
    assert {row.record_id: row.payload for row in streamed} == {
        **bodies,
        "plain": b"x" * 20_000,
    }
    assert {row.n_segments for row in streamed} == {1, 2, 3}
    assert (
        streamed == read_archives(spark, str(tmp_path)).orderBy("record_id").collect()
    )


def test_truncated_gzip_file_is_not_silently_skipped(spark, tmp_path):
    # This archive is intentionally truncated.
    archive = gzip.compress(
        b"".join(response("cut", encode_chunked(Random(3).randbytes(500), 70), 999))
    )
    (tmp_path / "cut.warc.gz").write_bytes(archive[:-100])
    assert collect_tuples(read_archives(spark, str(tmp_path)).select("problem")) == [
        ("truncated",)
    ]
    with pytest.raises(Exception, match="cut.warc.gz"):
        read_archives(spark, str(tmp_path), max_whole_bytes=0).collect()


def test_chunk_extensions_trailers_and_unchunked_bodies():
    headers = b"HTTP/1.1 200 OK\r\ntransfer-encoding: Chunked\r\n\r\n"
    assert (
        extract_http_payload(
            headers + b"A;name=1\r\n0123456789\r\n2\r\n\r\n\r\n0\r\nExpires: 0\r\n\r\n"
        )
        == b"0123456789\r\n"
    )
    assert extract_http_payload(b"HTTP/1.1 200 OK\r\n\r\n1\r\nx\r\n") == b"1\r\nx\r\n"
    with pytest.raises(MalformedRecordError):
        extract_http_payload(headers + b"1\r\nx\r\n")


def test_empty_input(spark, tmp_path):
    write_archives(create_df(spark, PAGES_SCHEMA, []), str(tmp_path / "out"))
    assert (
        collect_tuples(resolve_revisits(read_archives(spark, str(tmp_path / "out"))))
        == []
    )


def test_query_on_sample_data(spark, sample_dir):
    expected = expected_records(
        collect_tuples(read_corpus_table(spark, sample_dir, "pages"))
    )
    assert sorted_rows(
        queries.archive_round_trip(spark, sample_dir).select(SUMMARY_COLUMNS)
    ) == sorted_rows(expected)
