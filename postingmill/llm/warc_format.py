"""Serialization and parsing of WARC 1.1 records and the HTTP responses they contain."""

import base64
import gzip
import hashlib
import io
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator

CRLF = b"\r\n"
RECORD_START = b"WARC/"

RESPONSE_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n"

_GZIP_MAGIC = b"\x1f\x8b"
_END_OF_HEAD = re.compile(rb"\r?\n\r?\n")
_IS_CHUNKED = re.compile(
    rb"^transfer-encoding:.*\bchunked\s*$", re.IGNORECASE | re.MULTILINE
)
_CHUNK_SIZE = re.compile(rb"([0-9A-Fa-f]+)[ \t]*(?:;[^\r\n]*)?\r\n")


class MalformedRecordError(ValueError):
    """Raised when a record violates the format. The message is a short error code."""


class _ConcatenatedStream(io.RawIOBase):
    """A stream of byte strings joined by ``RECORD_START``. Only the current piece is held in memory."""

    def __init__(self, pieces: Iterable[bytes]):
        self._pieces = iter(pieces)
        self._current = io.BytesIO(next(self._pieces, b""))

    def readable(self) -> bool:
        return True

    def readinto(self, buffer) -> int:
        while (
            not (bytes_read := self._current.readinto(buffer))
            and (piece := next(self._pieces, None)) is not None
        ):
            self._current = io.BytesIO(RECORD_START + piece)
        return bytes_read


def digest(payload: bytes) -> str:
    """Return the Base32-encoded SHA-1 digest conventionally used in WARC archives."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record_id(*parts: object) -> str:
    """Build a deterministic record ID from ``parts``, so that task retries write the same ID."""
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, repr(parts))}>"


def encode_chunked(payload: bytes, chunk_bytes: int) -> bytes:
    """Apply HTTP chunked transfer encoding to the payload."""
    chunks = (
        payload[start : start + chunk_bytes]
        for start in range(0, len(payload), chunk_bytes)
    )
    return b"".join(b"%x\r\n%b\r\n" % (len(chunk), chunk) for chunk in (*chunks, b""))


def extract_http_payload(response: bytes) -> bytes:
    """Return the body of an HTTP message, stripping any chunked framing, chunk extensions and trailers."""
    separator = _END_OF_HEAD.search(response)
    if not separator:
        raise MalformedRecordError("bad_http")
    if not _IS_CHUNKED.search(response, 0, separator.start()):
        return response[separator.end() :]
    chunks, offset = [], separator.end()
    while size_match := _CHUNK_SIZE.match(response, offset):
        end = size_match.end() + int(size_match[1], 16)
        if end == size_match.end():
            return b"".join(chunks)
        if response[end : end + len(CRLF)] != CRLF:
            break
        chunks.append(response[size_match.end() : end])
        offset = end + len(CRLF)
    raise MalformedRecordError("bad_chunking")


def serialize_segments(
    headers: dict[str, object], block: bytes, segment_bytes: int
) -> Iterator[bytes]:
    """Yield a single record, or a first segment and continuation records if the block exceeds ``segment_bytes``."""
    if len(block) <= segment_bytes:
        yield record(headers, block)
        return
    yield record({**headers, "WARC-Segment-Number": 1}, block[:segment_bytes])
    origin_id = headers["WARC-Record-ID"]
    for segment_number, start in enumerate(
        range(segment_bytes, len(block), segment_bytes), 2
    ):
        continuation_headers = {
            "WARC-Type": "continuation",
            "WARC-Record-ID": record_id(origin_id, segment_number),
            "WARC-Date": headers.get("WARC-Date"),
            "WARC-Target-URI": headers.get("WARC-Target-URI"),
            "WARC-Segment-Origin-ID": origin_id,
            "WARC-Segment-Number": segment_number,
            "WARC-Segment-Total-Length": (
                len(block) if start + segment_bytes >= len(block) else None
            ),
        }
        yield record(continuation_headers, block[start : start + segment_bytes])


def record(headers: dict[str, object], block: bytes) -> bytes:
    """Serialize one WARC record, omitting headers whose value is None."""
    header_lines = "".join(
        f"{name}: {value}\r\n" for name, value in headers.items() if value is not None
    )
    return (
        f"WARC/1.1\r\n{header_lines}Content-Length: {len(block)}\r\n\r\n".encode()
        + block
        + CRLF * 2
    )


def read_records(pieces: Iterable[bytes]) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield ``(headers, block)`` for each record in a plain or gzipped archive, with header names lowercased.

    ``pieces`` is either the whole archive as one item or the archive split on ``RECORD_START``. Splitting inside
    a block is safe, because only the declared content length determines where a record ends.
    """
    stream = io.BufferedReader(_ConcatenatedStream(pieces))
    if stream.peek().startswith(_GZIP_MAGIC):
        stream = gzip.GzipFile(fileobj=stream)
    try:
        while line := stream.readline():
            if line.isspace():
                continue
            headers = _read_headers(stream)
            length = parse_int64(headers.get("content-length"))
            if (
                not line.startswith(RECORD_START)
                or length is None
                or not 0 <= length < 2**31
            ):
                raise MalformedRecordError("bad_header")
            block = stream.read(length)
            if len(block) < length:
                raise MalformedRecordError("truncated")
            yield headers, block
    except EOFError as error:
        raise MalformedRecordError("truncated") from error
    except (gzip.BadGzipFile, zlib.error) as error:
        raise MalformedRecordError("bad_gzip") from error


def parse_int64(value: str | None) -> int | None:
    """Parse a header value as a signed 64-bit integer, returning None if it is missing or invalid."""
    return (
        int(value)
        if value
        and re.fullmatch("-?[0-9]{1,19}", value)
        and -(2**63) <= int(value) < 2**63
        else None
    )


def _read_headers(stream: io.IOBase) -> dict[str, str]:
    headers, name = {}, None
    while (line := stream.readline().decode(errors="replace")).strip():
        if line[0] in " \t" and name:
            headers[name] = f"{headers[name]} {line.strip()}".lstrip()
        else:
            name, _, value = line.partition(":")
            name = name.strip().lower()
            headers[name] = value.strip()
    return headers
