"""JSON helpers that preserve what Spark's parser discards: number formatting and whether a value was a string."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_STRING_CONTENT = r'(?:[^"\\]++|\\.)*+'

# From the end of the previous match, skip strings, punctuation and integers, then capture the next Java double.
_NEXT_FLOAT_PATTERN = rf'\G((?:"{_STRING_CONTENT}"|[^"0-9-]++|(?!-0)-?[0-9]++(?![.eE]))*+)(-?[0-9][0-9.eE+-]*+)'


def quote_floats(text: Column, tag: Column) -> Column:
    """Wrap float literals such as 1.50 or 1e400 in tag-delimited strings so parsing preserves their formatting."""
    return F.regexp_replace(
        text,
        F.lit(_NEXT_FLOAT_PATTERN),
        F.concat(F.lit('$1"'), tag, F.lit("<$2>"), tag, F.lit('"')),
    )


def unquote_floats(text: Column, tag: Column) -> Column:
    """Reverse :func:`quote_floats` in a JSON fragment or in a parsed value that was itself a quoted float."""
    open_tag = F.concat(tag, F.lit("<"))
    close_tag = F.concat(F.lit(">"), tag)
    quote = F.lit('"')
    restored = text
    for marker in (
        F.concat(quote, open_tag),
        F.concat(close_tag, quote),
        open_tag,
        close_tag,
    ):
        restored = F.replace(restored, marker)
    return F.when(text.contains(tag), restored).otherwise(text)


def prefix_strings(text: Column) -> Column:
    """Prefix every string and key with "s" so that "1" and 1 remain distinguishable after parsing."""
    return F.regexp_replace(text, f'"({_STRING_CONTENT})"', '"s$1"')


def entries(prefixed_json: Column) -> Column:
    """Parse a JSON object into a string map, keeping duplicate keys. Return null for non-objects."""
    return F.from_json(prefixed_json, "map<string,string>")


def get_last_value(object_entries: Column | str, key: str) -> Column:
    """Look up a key in the :func:`entries` of prefixed JSON. For duplicate keys, return the last value."""
    return F.try_element_at(
        F.filter(F.map_entries(object_entries), lambda kv: kv.key == f"s{key}"),
        F.lit(-1),
    ).value


def extract_non_empty_string(value: Column) -> Column:
    """Return a prefixed value without its prefix if it is a non-empty string, otherwise null."""
    return F.when(value.like("s_%"), F.substr(value, F.lit(2)))
