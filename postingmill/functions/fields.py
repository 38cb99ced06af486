"""Parsing and cleaning rules for raw posting fields."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from postingmill.functions.text import contains_any, null_if_empty

# Title substrings that indicate an internship. Matching is intentionally loose: "International" also matches.
INTERNSHIP_TERMS = ("intern", "praktikum", "praktikant")
REMOTE_TERMS = ("remote",)
LOCATION_SEPARATOR = ", "

# Maximum applicant count (inclusive) for a low-competition posting.
LOW_COMPETITION_LIMIT = 50


def extract_city(location: Column | str) -> Column:
    """Return the first part of a location, untrimmed, or the whole location if it has no separator."""
    return F.substring_index(null_if_empty(location), LOCATION_SEPARATOR, 1)


def extract_country(location: Column | str) -> Column:
    """Return the last part of a location, untrimmed, or the whole location if it has no separator."""
    return F.substring_index(null_if_empty(location), LOCATION_SEPARATOR, -1)


def extract_employment_type(insights: Column | str) -> Column:
    """Return the first insight, which may be a work mode, contract type, pay range or benefit."""
    return F.get(insights, 0)


def is_internship(title: Column | str) -> Column:
    """Check whether the title contains an internship term. Never returns null."""
    return contains_any(title, INTERNSHIP_TERMS)


def is_remote(location: Column | str, work_type: Column | str) -> Column:
    """Check whether the location or work type indicates remote work. Never returns null."""
    return contains_any(work_type, REMOTE_TERMS) | contains_any(location, REMOTE_TERMS)


def applicants(text: Column | str = "applicant_count") -> Column:
    """Extract the first number from an applicant count: 100 for "over 100", 1200 for "1,200", null if absent."""
    return F.regexp_substr(F.replace(text, F.lit(",")), F.lit("[0-9]+")).try_cast("int")


def parse_leading_number(text: Column | str = "applicant_count") -> Column:
    """Parse leading digits like a loosely typed database's integer cast: 0 for "over 100", 1 for "1,200"."""
    number = null_if_empty(F.regexp_extract(text, "^ *([0-9]+)", 1)).try_cast("int")
    return F.when(F.isnotnull(text), F.coalesce(number, F.lit(0)))
