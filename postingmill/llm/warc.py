"""Write web pages to WARC archives and read them back, with revisit records and segment reassembly."""

import zlib
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone
from itertools import groupby
from string import punctuation
from typing import NamedTuple
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postingmill.llm.corpus import utf8_bytes
from postingmill.llm.tasks import map_rows
from postingmill.llm.warc_format import (
    RECORD_START,
    RESPONSE_HEAD,
    MalformedRecordError,
    encode_chunked,
    digest,
    extract_http_payload,
    read_records,
    record_id,
    serialize_segments,
    parse_int64,
)
from postingmill.operators.skew import broadcast_or_lookup
from postingmill.sources.folders import Folder
from postingmill.workspace import materialize

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_FILE_BYTES = 64 << 20

_METADATA_SCHEMA = "record_id string, record_type string, page_id long, url string, refers_to_record string"
_RECORD = f"{_METADATA_SCHEMA}, n_segments long, payload binary, payload_bytes long, payload_digest string, problem string"
_SEGMENT_SCHEMA = f"{_METADATA_SCHEMA}, is_http boolean, stated_digest string, number long, total long, block binary"


class _Segment(NamedTuple):
    """A physical WARC record. Continuation records use the ``record_id`` of their origin record."""

    record_id: str | None
    record_type: str | None
    page_id: int | None
    url: str | None
    refers_to_record: str | None
    is_http: bool
    stated_digest: str | None
    number: int | None
    total: int | None
    block: bytes


def write_archives(
    pages: DataFrame,
    path: str,
    min_revisit_bytes: int = 0,
    segment_bytes: int = 16 << 10,
    chunk_bytes: int = 4 << 10,
    fetched_at: datetime | None = None,
) -> None:
    """Write one record per row of ``page_id``, ``url`` and ``html`` to ``*.warc.gz`` files in a new directory.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the highest ID is written
    as a response and the others as revisit records. A response is an HTTP message in chunks of ``chunk_bytes``, and
    is segmented if it exceeds ``segment_bytes``. This bounds the file size; a record's segments may span files.

    Null HTML becomes an empty payload. A null or empty URL becomes ``about:blank``, and invalid URI characters are
    percent-encoded. Null IDs sort lowest. Duplicate rows are all written, with the same record type. Other
    columns are ignored, and empty input produces an archive with no records.
    """
    if segment_bytes < 1 or chunk_bytes < 1:
        raise ValueError("Segments and chunks need at least one byte.")
    warc_date = (
        (fetched_at or datetime.now())
        .astimezone(timezone.utc)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    payloads = pages.select(
        "page_id", utf8_bytes("url").alias("url"), utf8_bytes("html").alias("payload")
    )
    payloads = payloads.withColumn("content", F.sha2("payload", 256))
    duplicates = (
        payloads.filter(F.length("payload") >= min_revisit_bytes)
        .groupBy("content")
        .agg(F.max("page_id").alias("original"), F.count("*").alias("copies"))
        .filter("copies > 1")
    )

    def encode_gzip_members(rows):
        for page_id, url, payload, content_hash, original_id in rows:
            is_revisit = original_id not in (None, page_id)
            headers = {
                "WARC-Type": "revisit" if is_revisit else "response",
                "WARC-Record-ID": record_id(page_id, content_hash),
                "WARC-Date": warc_date,
                "WARC-Target-URI": quote(url, safe=punctuation) or "about:blank",
                "WARC-Payload-Digest": f"sha1:{digest(payload)}",
                "WARC-Profile": _REVISIT_PROFILE if is_revisit else None,
                "WARC-Refers-To": (
                    record_id(original_id, content_hash) if is_revisit else None
                ),
                "Page-ID": page_id,
                "Content-Type": "application/http; msgtype=response",
            }
            block = (
                RESPONSE_HEAD
                if is_revisit
                else RESPONSE_HEAD + encode_chunked(payload, chunk_bytes)
            )
            yield from (
                (_gzip_line(segment),)
                for segment in serialize_segments(headers, block, segment_bytes)
            )

    joined = broadcast_or_lookup(
        payloads, materialize(duplicates), ["content"], "left"
    ).select(*payloads.columns, "original")
    # The text sink writes bytes unchanged, supports any file system and uses Spark's commit protocol.
    lines = map_rows(joined, encode_gzip_members, "line binary").select(
        F.col("line").cast("string")
    )
    lines.write.option("maxRecordsPerFile", max(1, _FILE_BYTES // segment_bytes)).text(
        path, "none", lineSep="\0"
    )
    folder = Folder(pages.sparkSession, path)
    for name in folder.names("part-*.txt"):
        folder.rename(name, name.removesuffix(".txt") + ".warc.gz")


def read_archives(
    spark: SparkSession, path: str, max_whole_bytes: int = _FILE_BYTES
) -> DataFrame:
    """Read the ``*.warc`` and ``*.warc.gz`` files in a directory, returning one row per logical record.

    Gzipped files larger than ``max_whole_bytes`` are streamed, so they can be any size, but a decompression
    error in one fails the job. Other files are loaded whole and must fit in a task's memory.

    Segments are grouped by origin ID across all files, sorted, deduplicated and validated against the declared
    total length. Only segmented records are shuffled, at the cost of scanning the files twice.

    ``payload`` is the HTTP body with chunked encoding removed, or the raw block of a non-HTTP record. It is null
    for revisits (see :func:`resolve_revisits`) and for malformed records, which report their error in ``problem``.
    If the rest of a file is unreadable, a single row reports the error with the file path as its ``url``.
    """
    file_pieces = _read_file_pieces(spark, path, max_whole_bytes)

    def parse_unsegmented(rows):
        for file_path, archive in _group_by_file(rows):
            try:
                yield from (
                    _finalize_record(record, 1, record.block)
                    for record in _parse_segments(archive, segmented=False)
                )
            except MalformedRecordError as error:
                yield None, None, None, file_path, None, 0, None, None, None, str(error)

    def parse_segmented(rows):
        for _, archive in _group_by_file(rows):
            try:
                yield from _parse_segments(archive, segmented=True)
            except MalformedRecordError:
                continue  # Reported by parse_unsegmented.

    def reassemble(rows):
        for _, group in groupby(
            map(_Segment._make, rows), key=lambda segment: segment.record_id
        ):
            yield from _reassemble_segments(group)

    segments = map_rows(file_pieces, parse_segmented, _SEGMENT_SCHEMA).repartition(
        "record_id"
    )
    sorted_segments = segments.sortWithinPartitions("record_id", "number")
    return map_rows(file_pieces, parse_unsegmented, _RECORD).union(
        map_rows(sorted_segments, reassemble, _RECORD)
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Drop payloads and fill in each revisit with its response's size, digest and page ID (as ``refers_to``).

    If the response is missing or malformed, the revisit's ``problem`` is ``missing_response``.
    """
    metadata = materialize(records.drop("payload"))
    responses = (
        metadata.filter(F.isnotnull("payload_digest"))
        .join(
            metadata.select(F.col("refers_to_record").alias("record_id")).distinct(),
            "record_id",
            "left_semi",
        )
        .groupBy(F.col("record_id").alias("refers_to_record"))
        .agg(
            F.max(F.struct("page_id", "payload_bytes", "payload_digest")).alias(
                "response"
            )
        )
        .withColumn("record_type", F.lit("revisit"))
    )
    joined = broadcast_or_lookup(
        metadata, materialize(responses), ["record_type", "refers_to_record"], "left"
    )
    is_unresolved = (F.col("record_type") == "revisit") & F.isnull("response")
    resolved_cols = {
        name: F.coalesce(name, f"response.{name}")
        for name in ("payload_bytes", "payload_digest")
    }
    resolved_cols["problem"] = F.coalesce(
        "problem", F.when(is_unresolved, "missing_response")
    )
    return joined.withColumns(resolved_cols).select(
        *metadata.columns, F.col("response.page_id").alias("refers_to")
    )


def _gzip_line(data: bytes) -> bytes:
    """Compress data into a gzip member, omitting the final zero byte that the text sink adds as the line separator."""
    compressor = zlib.compressobj(1, wbits=16 + zlib.MAX_WBITS)
    member = compressor.compress(data) + compressor.flush()
    # The final byte is the high byte of the uncompressed size. At 16 MB or more it is nonzero, so append an empty member.
    return member[:-1] if member[-1] == 0 else member + _gzip_line(b"")


def _read_file_pieces(
    spark: SparkSession, path: str, max_whole_bytes: int
) -> DataFrame:
    """Return (file path, piece) rows for :func:`read_records`. Each file's pieces stay in order in one partition."""
    file_path = F.col("_metadata.file_path")
    # Spark never splits a gzipped file across tasks, and uses this predicate to prune files before opening them.
    should_stream = file_path.endswith(".gz") & (
        F.col("_metadata.file_size") > max_whole_bytes
    )
    whole_files = (
        spark.read.format("binaryFile")
        .load(path, pathGlobFilter="*.warc{,.gz}")
        .filter(~should_stream)
    )
    streamed_pieces = spark.read.text(
        path, lineSep=RECORD_START.decode(), pathGlobFilter="*.warc.gz"
    ).filter(should_stream)
    return whole_files.select(file_path, "content").union(
        streamed_pieces.select(file_path, F.col("value").cast("binary"))
    )


def _group_by_file(
    rows: Iterable[tuple[str, bytes]],
) -> Iterator[tuple[str, Iterator[bytes]]]:
    for file_path, file_rows in groupby(rows, key=lambda row: row[0]):
        yield file_path, (piece for _, piece in file_rows)


def _parse_segments(archive: Iterable[bytes], segmented: bool) -> Iterator[_Segment]:
    for headers, block in read_records(archive):
        if ("warc-segment-number" in headers) == segmented:
            yield _Segment(
                record_id=headers.get("warc-segment-origin-id")
                or headers.get("warc-record-id"),
                record_type=headers.get("warc-type"),
                page_id=parse_int64(headers.get("page-id")),
                url=headers.get("warc-target-uri"),
                refers_to_record=headers.get("warc-refers-to"),
                is_http=headers.get("content-type", "")
                .lower()
                .startswith("application/http"),
                stated_digest=headers.get("warc-payload-digest"),
                number=parse_int64(headers.get("warc-segment-number")),
                total=parse_int64(headers.get("warc-segment-total-length")),
                block=block,
            )


def _reassemble_segments(sorted_segments: Iterable[_Segment]) -> Iterator[tuple]:
    """Reassemble one record from its sorted segments and yield it once per copy of the first segment."""
    parts, n_copies = [], 0
    for segment in sorted_segments:
        n_copies += segment.number == 1
        if not parts or segment.number != parts[-1].number:
            parts.append(segment)
    block = b"".join(part.block for part in parts)
    problem = None
    if [part.number for part in parts] != list(range(1, len(parts) + 1)) or parts[
        -1
    ].total is None:
        problem = "missing_segment"
    elif parts[-1].total != len(block):
        problem = "wrong_total_length"
    yield from [_finalize_record(parts[0], len(parts), block, problem)] * max(
        n_copies, 1
    )


def _finalize_record(
    origin: _Segment, n_segments: int, block: bytes, problem: str | None = None
) -> tuple:
    metadata = (
        origin.record_id,
        origin.record_type,
        origin.page_id,
        origin.url,
        origin.refers_to_record,
        n_segments,
    )
    if not problem and origin.record_type != "revisit":
        try:
            payload = extract_http_payload(block) if origin.is_http else block
            return (
                *metadata,
                payload,
                len(payload),
                _verify_digest(payload, origin.stated_digest),
                None,
            )
        except MalformedRecordError as error:
            problem = str(error)
    return *metadata, None, None, None, problem


def _verify_digest(payload: bytes, digest_header: str | None) -> str:
    actual = digest(payload)
    algorithm, _, expected = (digest_header or "").upper().partition(":")
    if algorithm == "SHA1" and len(expected) == len(actual) and expected != actual:
        raise MalformedRecordError("wrong_digest")
    return actual
