"""Join texts to the phrases they contain without a cross join.

Uses two equi-joins. The first matches the bytes at each offset of a text against the phrase prefixes to get
the candidate phrase lengths; the second matches the substrings of those lengths against the phrases. The
cost per text therefore depends on the number of distinct lengths, not on the number of phrases.

Offsets are in bytes: byte slicing takes constant time, and UTF-8 only matches at character boundaries. Joining
on 64-bit hashes is several times faster than on raw bytes, and every match is verified against the text itself.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postingmill.operators.broadcasting import (
    fits_broadcast,
    disable_broadcast,
    estimate_size_bytes,
)
from postingmill.operators.skew import lookup
from postingmill.workspace import materialize

_PREFIX_BYTES = 4


def join_on_substring(df: DataFrame, text: Column, phrases: DataFrame) -> DataFrame:
    """Join each row to every phrase that is a literal substring of its ``text``.

    ``phrases`` has a single column of distinct, non-empty strings, which is appended to the columns of ``df``.
    The phrases are broadcast if their estimated size allows, which avoids shuffling ``df``. Otherwise each
    distinct text is searched once, using salted joins that shuffle its digest instead of the full text.
    """
    (phrase_col,) = phrases.columns
    encoded = phrases.withColumn("_stretch", F.col(phrase_col).cast("binary"))
    length = F.length("_stretch")
    prefix = F.substring("_stretch", 1, _PREFIX_BYTES)
    size_bytes, max_length, prefix_lengths = encoded.agg(
        estimate_size_bytes(encoded), F.max(length), F.collect_set(F.length(prefix))
    ).first()
    if not prefix_lengths:
        return df.withColumn(phrase_col, F.lit(None).cast("string")).limit(0)
    prefixes = encoded.select(
        F.xxhash64(prefix).alias("_opening"), length.alias("_length")
    ).distinct()
    texts = df.withColumn("_text", text)

    if fits_broadcast(df.sparkSession, size_bytes):
        prefix_matches = _explode_offsets(texts, prefix_lengths, max_length).join(
            F.broadcast(prefixes), "_opening"
        )
        hash_cols = {"_stretch": F.xxhash64("_stretch")}
        matches = (
            _extract_candidate_substrings(prefix_matches)
            .withColumns(hash_cols)
            .join(F.broadcast(encoded.withColumns(hash_cols)), "_stretch")
        )
        before_first_match = F.call_function(
            "substring_index", F.col("_text"), F.col(phrase_col), F.lit(1)
        )
        return matches.filter(
            F.col("_offset") == F.octet_length(before_first_match) + 1
        ).select(*df.columns, phrase_col)

    texts = materialize(texts.withColumn("_digest", F.unhex(F.sha2("_text", 256))))
    offsets = _explode_offsets(
        texts.select("_digest", "_text").distinct(), prefix_lengths, max_length
    ).drop("_text")
    substrings = _extract_candidate_substrings(
        lookup(offsets, disable_broadcast(prefixes), ["_opening"])
    )
    matched_phrases = (
        lookup(substrings, disable_broadcast(encoded), ["_stretch"])
        .select("_digest", phrase_col)
        .distinct()
    )
    return lookup(texts, matched_phrases, ["_digest"]).select(*df.columns, phrase_col)


def _explode_offsets(
    texts: DataFrame, prefix_lengths: list[int], max_length: int
) -> DataFrame:
    """Explode texts to one row per offset and prefix length, with the next ``max_length`` bytes in ``_ahead``."""
    last_offset = F.length("_bytes") - F.col("_width") + 1
    return (
        texts.withColumn("_bytes", F.col("_text").cast("binary"))
        .withColumn("_width", F.explode(F.lit(sorted(prefix_lengths))))
        .filter(last_offset >= 1)
        .withColumn("_offset", F.explode(F.sequence(F.lit(1), last_offset)))
        .withColumn(
            "_opening",
            F.xxhash64(F.substring("_bytes", F.col("_offset"), F.col("_width"))),
        )
        .withColumn(
            "_ahead", F.substring("_bytes", F.col("_offset"), F.lit(max_length))
        )
        .drop("_bytes", "_width")
    )


def _extract_candidate_substrings(prefix_matches: DataFrame) -> DataFrame:
    in_bounds = prefix_matches.filter(F.col("_length") <= F.length("_ahead"))
    substring = F.substring("_ahead", F.lit(1), F.col("_length"))
    return in_bounds.withColumn("_stretch", substring).drop(
        "_opening", "_ahead", "_length"
    )
