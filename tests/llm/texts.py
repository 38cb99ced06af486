"""Synthetic text and edge-case rows that every operator must handle."""

from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.helpers import create_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
PAGES_SCHEMA = "page_id long, url string, html string"
BENCHMARK_SCHEMA = "item_id long, text string"

# Column names that the operators use internally.
CONFLICTING_COLUMNS = """key group x data words start end removed runs place owner unwanted copy kept fingerprint variant n_words
    content""".split()

_SYLLABLES = (
    "ba ce di fo gu han jel kim lor mun nä pé qui ros tu vel wen yl zu st".split()
)


def generate_text(rng: Random, n_words: int) -> str:
    """Generate sentences of synthetic words, with up to three sentences per line."""
    words = [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(n_words)
    ]
    sentences = [
        " ".join(words[i : i + 9]).capitalize() + "." for i in range(0, n_words, 9)
    ]
    return "\n".join(
        " ".join(sentences[i : i + 3]) for i in range(0, len(sentences), 3)
    )


def generate_edge_case_rows(rng: Random) -> list[tuple]:
    """Generate rows covering null, empty and blank texts, null IDs, a duplicate row, and two texts sharing an ID."""
    duplicate_text = generate_text(rng, 70)
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\r\n\x0b\x0c"),
        (9004, "One"),
        (9005, "ÄÖ İ ΣΑΣ \u00a0 \x00 日本語 🙂🙂 \x1c\x85 end"),
        (None, generate_text(rng, 60)),
        (None, None),
        (9006, duplicate_text),
        (9006, duplicate_text),
        (9007, generate_text(rng, 55)),
        (9007, generate_text(rng, 65)),
        (-(2**63), generate_text(rng, 52)),
    ]


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Build a multi-partition DataFrame with conflicting columns from (doc_id, text[, lang, source]) tuples."""
    full_rows = [(*row, "en", "web")[:4] + (len(row[1] or ""),) for row in rows]
    return with_conflicting_columns(create_df(spark, DOCUMENTS_SCHEMA, full_rows))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.repartition(3).withColumns(
        {name: F.lit(f"my {name}") for name in CONFLICTING_COLUMNS}
    )
