"""Token counts per document field or section.

Tokenizing sections separately produces different tokens than a model would see. Instead, each document is encoded
once, and the tokens' character spans are joined to the section spans. Both are in the same row and the tokens are
ordered, so the interval join is a binary search and needs no shuffle.
"""

import re
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postingmill.llm.byte_bpe import ByteBpe, broadcast_ranks
from postingmill.llm.corpus import text_or_empty, utf8_bytes
from postingmill.llm.tasks import map_rows

# Each rule picks the anchor character in a token's half-open span that determines the token's section.
ATTRIBUTION_RULES = {
    "first": lambda starts, ends: starts,
    "middle": lambda starts, ends: (starts + ends - 1) // 2,
    "last": lambda starts, ends: ends - 1,
}

_LINE_BREAKS = re.compile(r"\n+(?=[^\n])")
_SECTION_FIELD_TYPES = {
    "name": "string",
    "start": "long",
    "end": "long",
    "n_tokens": "long",
    "n_crossing": "long",
    "token_share": "double",
}


def concat_fields(
    docs: DataFrame, fields: Sequence[str], separator: str = "\n"
) -> DataFrame:
    """Return ``doc_id``, the concatenated ``text`` and one section per field. Null fields are treated as empty."""
    start, sections = F.lit(0), []
    for field in fields:
        end = start + F.length(text_or_empty(field))
        sections.append(
            F.struct(F.lit(field).alias("name"), start.alias("start"), end.alias("end"))
        )
        start = end + len(separator)
    text = F.concat_ws(separator, *map(text_or_empty, fields))
    return docs.select(
        "doc_id", text.alias("text"), F.array(*sections).alias("sections")
    )


def attribute_tokens(
    docs: DataFrame,
    sections_col: str | None = None,
    rule: str = "middle",
    rank_file: str | None = None,
) -> DataFrame:
    """Return token counts with one row per ``doc_id`` and ``section`` index.

    ``sections_col`` names an array column of ``name``, ``start`` and ``end`` structs, given as half-open character
    ranges. If omitted, the sections are paragraphs: the lines of ``text``, each with its trailing line breaks.

    - ``n_tokens``: tokens whose ``first``, ``middle`` or ``last`` character, depending on ``rule``, is in the
      section. For a token spanning two sections, ``middle`` picks the larger overlap, or the earlier one on a tie.
    - ``n_crossing``: tokens that overlap the section and extend beyond it.
    - ``token_share``: the token count with crossing tokens prorated by bytes.
    - ``doc_tokens``: the document's total token count. If the sections cover the text without gaps or overlaps,
      ``n_tokens`` and ``token_share`` each sum to it.

    Sections may overlap or leave gaps. Their bounds are clipped to the text, and null bounds default to its start
    or end. A row with no sections gets one unnamed section covering the whole text. Null texts are treated as
    empty and get zero counts; long texts are not truncated. Rows are processed independently, so null or duplicate
    ids pass through. Other columns are ignored, and empty input gives empty output.
    """
    if rule not in ATTRIBUTION_RULES:
        raise ValueError(f"The rule must be one of {', '.join(ATTRIBUTION_RULES)}.")
    ranks = broadcast_ranks(docs.sparkSession, rank_file)

    def count_tokens(rows):
        encoder = ByteBpe(ranks.value)
        token_lengths = encoder.token_lengths()
        for doc_id, data, *section_values in rows:
            text = data.decode(errors="replace")
            names, starts, ends = (
                _clip_sections(section_values[0], len(text))
                if section_values
                else _split_paragraphs(text)
            )
            lengths = token_lengths[encoder.encode(text)]
            yield doc_id, len(lengths), names, starts, ends, *_join_intervals(
                text, lengths, starts, ends, rule
            )

    arrays_ddl = ", ".join(
        f"{name} array<{dtype}>" for name, dtype in _SECTION_FIELD_TYPES.items()
    )
    texts = docs.select(
        "doc_id",
        utf8_bytes().alias("data"),
        *([F.col(sections_col).alias("sections")] if sections_col else []),
    )
    counts_df = map_rows(
        texts, count_tokens, f"doc_id long, doc_tokens long, {arrays_ddl}"
    )
    exploded_df = counts_df.select(
        "doc_id",
        "doc_tokens",
        F.posexplode(F.arrays_zip(*_SECTION_FIELD_TYPES)).alias("section", "own"),
    )
    return exploded_df.select("doc_id", "section", "own.*", "doc_tokens")


def _split_paragraphs(text: str) -> tuple[list, np.ndarray, np.ndarray]:
    bounds = np.array(
        [
            0,
            *(match.end() for match in _LINE_BREAKS.finditer(text.rstrip("\n"))),
            len(text),
        ]
    )
    return ["paragraph"] * (len(bounds) - 1), bounds[:-1], bounds[1:]


def _clip_sections(
    sections: list[dict | None] | None, length: int
) -> tuple[list, np.ndarray, np.ndarray]:
    sections = [section or {} for section in sections or [None]]
    starts = np.clip([section.get("start") or 0 for section in sections], 0, length)
    ends = np.clip(
        [
            length if section.get("end") is None else section["end"]
            for section in sections
        ],
        starts,
        length,
    )
    return [section.get("name") for section in sections], starts, ends


def _join_intervals(
    text: str,
    token_lengths: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    rule: str,
) -> tuple:
    """Return the attributed, boundary-crossing and prorated token counts for each section."""
    # Append a sentinel character so the end of the text also has a byte offset.
    is_char_start = np.frombuffer(text.encode() + b" ", np.uint8) & 0xC0 != 0x80
    byte_to_char = np.cumsum(is_char_start, dtype=np.int32) - 1
    char_to_byte = np.flatnonzero(is_char_start)
    token_offsets = np.concatenate([[0], np.cumsum(token_lengths)])
    token_starts = byte_to_char[token_offsets[:-1]]
    token_ends = byte_to_char[token_offsets[1:] - 1] + 1

    bounds = np.array([starts, ends])
    anchors_before = ATTRIBUTION_RULES[rule](token_starts, token_ends).searchsorted(
        bounds
    )
    num_started = token_starts.searchsorted(bounds)
    num_ended = token_ends.searchsorted(bounds, "right")
    num_overlapping = np.where(ends > starts, num_started[1] - num_ended[0], 0)
    num_contained = np.maximum(num_ended[1] - num_started[0], 0)
    token_positions = np.interp(
        char_to_byte[bounds], token_offsets, np.arange(len(token_offsets))
    )
    return (
        anchors_before[1] - anchors_before[0],
        num_overlapping - num_contained,
        token_positions[1] - token_positions[0],
    )
