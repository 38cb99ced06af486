"""Text matching, tokenization and normalization expressions."""

import operator
import re
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

_WORD_CHARACTER = r"[\p{L}\p{N}]"

# A filter re-evaluates lower() for each term, so a single regex is faster above this many terms.
_MAX_SEPARATE_TERMS = 3


def is_filled(text: Column | str) -> Column:
    """Check whether the text is neither null nor empty. Never returns null."""
    text = F.col(text) if isinstance(text, str) else text
    return text.isNotNull() & (text != "")


def null_if_empty(text: Column | str) -> Column:
    """Replace empty strings with null."""
    return F.nullif(text, F.lit(""))


def contains_any(text: Column | str, terms: Iterable[str]) -> Column:
    """Check whether the text contains any term as a literal substring, ignoring case. Return false for null text."""
    lower_text, terms = F.lower(text), [term.lower() for term in terms]
    if len(terms) > _MAX_SEPARATE_TERMS:
        has_match = lower_text.rlike("|".join(map(re.escape, terms)))
    else:
        has_match = reduce(operator.or_, map(lower_text.contains, terms), F.lit(False))
    return F.coalesce(has_match, F.lit(False))


def matches_keyword(lower_text: Column, keyword: str) -> Column:
    """Check whether lowercased text contains the keyword, ignoring case. Only ``%`` and ``_`` are wildcards."""
    keyword = keyword.lower()
    # Prefilter on the longest literal substring so most rows skip the more expensive LIKE match.
    longest_literal = max(re.split("[%_]", keyword), key=len)
    return lower_text.contains(longest_literal) & lower_text.like(
        "%" + keyword.replace("\\", "\\\\") + "%"
    )


def words(text: Column | str) -> Column:
    """Tokenize text into lowercase alphanumeric words, preserving order and duplicates."""
    return F.regexp_extract_all(F.lower(text), F.lit(_WORD_CHARACTER + "+"), 0)


def word_set(text: Column | str) -> Column:
    """Return the sorted distinct words. Single-character words are dropped, which removes tags like (m/w/d)."""
    tokens = F.regexp_extract_all(F.lower(text), F.lit(_WORD_CHARACTER + "{2,}"), 0)
    return F.sort_array(F.array_distinct(tokens))


def squashed(text: Column | str) -> Column:
    """Lowercase and trim the text, collapsing consecutive Unicode whitespace into a single space."""
    return F.trim(F.regexp_replace(F.lower(text), r"\p{IsWhite_Space}+", " "))


def composed(text: Column | str) -> Column:
    """Normalize text to Unicode NFC using the ICU library bundled with Spark."""
    normalized = F.java_method(
        F.lit("com.ibm.icu.text.Normalizer"), F.lit("compose"), text, F.lit(False)
    )
    return F.when(F.isnotnull(text), normalized)
