"""Byte-level BPE encoding and decoding with tiktoken and a local rank file.

Token ids are stored as little-endian unsigned 32-bit integers in a binary column, ready for ``numpy.frombuffer``.
"""

import base64
import heapq
import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import regex
import tiktoken
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession

from postingmill.llm.corpus import utf8_bytes
from postingmill.llm.tasks import map_rows

DEFAULT_RANK_FILE = "byte_bpe_multi_50k.tiktoken"

# The pre-tokenization pattern that the rank files were trained with. Each match is encoded independently.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Pre-token boundaries that hold regardless of what follows: before whitespace, and between a word and punctuation.
_SAFE_SPLIT_PATTERN = (
    r"(?<=\S)(?=[ \t\r\n])|(?<=[0-9A-Za-zぁ-ゖ一-龥])(?=[!-/:-@、。，])"
)

_TOKEN_DTYPE = np.dtype("<u4")
_MAX_RANK_FILE_BYTES = 64 << 20


class ByteBpe:
    """A per-task tokenizer built from the contents of a rank file."""

    def __init__(self, rank_data: bytes, piece_length: int = 8_192):
        lines = (line.split() for line in rank_data.splitlines() if line.strip())
        self._ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        self._encoding = tiktoken.Encoding(
            "local",
            pat_str=SPLIT_PATTERN,
            mergeable_ranks=self._ranks,
            special_tokens={},
        )
        self._piece_length = piece_length
        self._safe_cut = regex.compile(_SAFE_SPLIT_PATTERN)

    def encode(self, text: str) -> np.ndarray:
        """Encode text of any length into token ids. Special token strings are treated as ordinary text."""
        return np.concatenate(
            [
                np.array(self._encode_piece(piece), _TOKEN_DTYPE)
                for piece in self._pieces(text)
            ]
        )

    def decode(self, ids: np.ndarray) -> bytes:
        """Decode token ids into bytes. A partial sequence may not be valid UTF-8."""
        step = self._piece_length
        return b"".join(
            self._encoding.decode_bytes(ids[i : i + step].tolist())
            for i in range(0, len(ids), step)
        )

    def token_lengths(self) -> np.ndarray:
        """Return the byte length of each token, indexed by id."""
        lengths = np.zeros(self._encoding.n_vocab, np.int64)
        lengths[list(self._ranks.values())] = [len(token) for token in self._ranks]
        return lengths

    def _pieces(self, text: str) -> Iterator[str]:
        start = 0
        while boundary := self._safe_cut.search(text, start + self._piece_length):
            yield text[start : boundary.start()]
            start = boundary.start()
        yield text[start:]

    def _encode_piece(self, piece: str) -> list[int]:
        if len(piece) <= 2 * self._piece_length:
            return self._encoding.encode_ordinary(piece)
        # No safe split point was nearby. On a very long match, tiktoken takes quadratic time or overflows its stack.
        ids = []
        for match in regex.findall(SPLIT_PATTERN, piece):
            is_oversized = len(match) > self._piece_length
            ids += (
                self._merge_by_heap(match.encode())
                if is_oversized
                else self._encoding.encode_ordinary(match)
            )
        return ids

    def _merge_by_heap(self, data: bytes) -> list[int]:
        """Apply BPE merges to adjacent tokens, lowest rank first, breaking ties by leftmost position."""
        if data in self._ranks:
            return [self._ranks[data]]
        size = len(data)
        token_ends = list(range(1, size + 1))
        prev_starts = list(range(-1, size))
        merge_heap = []

        def push_candidate(start: int) -> None:
            if start >= 0 and token_ends[start] < size:
                end = token_ends[token_ends[start]]
                if (rank := self._ranks.get(data[start:end])) is not None:
                    heapq.heappush(merge_heap, (rank, start, end))

        for start in range(size):
            push_candidate(start)
        while merge_heap:
            _, start, end = heapq.heappop(merge_heap)
            middle = token_ends[start]
            if 0 < middle < size and token_ends[middle] == end:
                token_ends[start], token_ends[middle], prev_starts[end] = end, 0, start
                push_candidate(prev_starts[start])
                push_candidate(start)
        return [
            self._ranks[data[start:end]] for start, end in enumerate(token_ends) if end
        ]


def broadcast_ranks(spark: SparkSession, rank_file: str | None = None) -> Broadcast:
    """Broadcast a driver-local rank file to the executors. Defaults to ``DEFAULT_RANK_FILE`` in ``$TOKENIZER_DIR``."""
    if not rank_file and "TOKENIZER_DIR" not in os.environ:
        raise ValueError("Name a rank file or set TOKENIZER_DIR.")
    path = (
        Path(rank_file)
        if rank_file
        else Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANK_FILE)
    )
    if path.stat().st_size > _MAX_RANK_FILE_BYTES:
        raise ValueError(f"{path} is too large for a rank file.")
    return spark.sparkContext.broadcast(path.read_bytes())


def encode_texts(
    docs: DataFrame, rank_file: str | None = None, decode: bool = False
) -> DataFrame:
    """Tokenize each row and return its ``doc_id``, ``n_tokens`` and ``token_ids``.

    If ``decode`` is set, also return the round-tripped bytes as ``decoded``.

    Null and empty texts have no tokens. Long texts are encoded in pieces without changing the resulting ids.
    Invalid UTF-8 is replaced with U+FFFD. Rows are processed independently, so null or duplicate ids pass through
    and there is no shuffle. Other columns are ignored, and empty input produces empty output.
    """
    ranks = broadcast_ranks(docs.sparkSession, rank_file)

    def encode_partition(rows):
        encoder = ByteBpe(ranks.value)
        for doc_id, data in rows:
            ids = encoder.encode(data.decode(errors="replace"))
            yield doc_id, len(ids), ids.tobytes(), (
                encoder.decode(ids) if decode else None
            )

    texts = docs.select("doc_id", utf8_bytes().alias("data"))
    encoded = map_rows(
        texts,
        encode_partition,
        "doc_id long, n_tokens long, token_ids binary, decoded binary",
    )
    return encoded if decode else encoded.drop("decoded")


def decode_tokens(encoded: DataFrame, rank_file: str | None = None) -> DataFrame:
    """Decode each row's ``token_ids`` and return its ``doc_id`` and the raw bytes as ``decoded``.

    Null is treated as an empty sequence. A token id missing from the rank file fails the job.
    """
    ranks = broadcast_ranks(encoded.sparkSession, rank_file)

    def decode_partition(rows):
        decoder = ByteBpe(ranks.value)
        return (
            (doc_id, decoder.decode(np.frombuffer(ids or b"", _TOKEN_DTYPE)))
            for doc_id, ids in rows
        )

    return map_rows(
        encoded.select("doc_id", "token_ids"),
        decode_partition,
        "doc_id long, decoded binary",
    )
