"""Quality filters that adapt to each language and source, using only built-in Spark functions.

Two fixed rules reject texts that are too short or too repetitive. Each remaining text is converted to a feature vector
and rejected if it is an outlier under the robust covariance estimate for its language and source.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postingmill.llm.corpus import document_key, let, text_or_empty, exclude_by_key
from postingmill.llm.robust_covariance import RobustCovariance, chi_square_quantile
from postingmill.operators.skew import broadcast_or_lookup
from postingmill.workspace import materialize

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

# Fit on the most similar half of the distinct texts, so a large minority of near-duplicates stays outside the support.
SUPPORT_FRACTION = 0.5

# Maps each feature expression to its standard deviation floor in any group. All features are ratios, so length alone
# cannot make a text an outlier. The square root stabilizes the variance of small ratios.
FEATURES = {
    "ln(word_chars / n_words)": 0.06,
    "sqrt(n_symbols / word_chars)": 0.04,
    "sqrt(n_capitals / word_chars)": 0.05,
    "sqrt(n_digits / word_chars)": 0.08,
    "sqrt(n_dup_lines / n_lines)": 0.15,
    "sqrt(n_repeat_words / n_words)": 0.12,
}

# These floors allow for one phone number or duplicate line being a large fraction of a short text. Above the reference
# size they scale by 1 / sqrt(size), like sampling error, down to half their value. The repeated-word floor is not
# scaled, since that ratio grows with length.
_RELATIVE_SIZES = {
    "sqrt(n_digits / word_chars)": "word_chars / 1000",
    "sqrt(n_dup_lines / n_lines)": "n_lines / 10",
}
_MIN_FLOOR_SCALE = 0.5

# Java regexes only recognize ASCII whitespace.
_WORD_CHARACTER = r"\S"
_SYMBOL = r"[#*$%&|<>]"
_WINDOW_WORDS = 3
_START_BITS = 31


def compute_text_statistics(text: Column) -> Column:
    """Return a struct of counts for a non-null text. Words are split on ASCII whitespace.

    ``n_lines`` counts non-blank lines, and ``n_dup_lines`` counts those that duplicate an earlier line.
    ``n_repeat_words`` counts the words covered by trigrams that occur more than once.
    """

    def compute_counts(parts: Column) -> Column:
        words = parts.words
        lines = parts.lines
        special_chars = parts.marks
        columns = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": F.regexp_count(special_chars, F.lit(_SYMBOL)),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": F.when(
                F.size(words) > _WINDOW_WORDS, _count_repeated_words(words)
            ).otherwise(0),
            "n_lines": F.size(lines),
            "n_capitals": F.regexp_count(special_chars, F.lit(r"\p{Lu}")),
            "n_digits": F.regexp_count(special_chars, F.lit("[0-9]")),
        }
        return F.struct(
            *(column.cast("long").alias(name) for name, column in columns.items())
        )

    all_words = F.regexp_extract_all(text, F.lit(_WORD_CHARACTER + "+"), 0)
    all_lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(_WORD_CHARACTER))
    # Strip lowercase letters and spaces first: they make up most of the text and match none of the counted classes.
    stripped = F.regexp_replace(text, "[a-z ]+", "")
    return let(
        F.struct(
            all_words.alias("words"), all_lines.alias("lines"), stripped.alias("marks")
        ),
        compute_counts,
    )


def evaluate_quality(
    docs: DataFrame, coverage: float = 0.9999, min_group_size: int = 30
) -> DataFrame:
    """Return each row's ``doc_id``, :func:`compute_text_statistics` counts, ``base_failed``, ``kept`` and ``distance``.

    ``base_failed`` flags texts with fewer than 50 words or more than half their words repeated. The remaining texts
    are deduplicated to fit a minimum covariance determinant estimate per ``lang`` and ``source``. A text is kept if
    its squared Mahalanobis ``distance`` is at most the chi-square quantile for ``coverage``. Sources with fewer than
    ``min_group_size`` distinct eligible texts are too small to fit separately and are pooled by language. Tolerances
    for digits and duplicate lines are tighter for longer texts.

    Null text is treated as empty and fails the base rules with a null distance. Texts are never truncated. A null
    language or source is a regular grouping value. Each input row produces one output row, even with a null or
    duplicate id, and identical texts in a group get the same result. Other columns are ignored, and empty input
    produces empty output.
    """
    flagged = _with_quality_flags(docs, coverage, min_group_size)
    return flagged.select("key.doc_id", *flagged.drop("key").columns)


def drop_low_quality(
    docs: DataFrame, coverage: float = 0.9999, min_group_size: int = 30
) -> DataFrame:
    """Return the documents that pass :func:`evaluate_quality`, preserving all columns."""
    rejected = _with_quality_flags(docs, coverage, min_group_size).filter(
        ~F.col("kept")
    )
    return exclude_by_key(docs, document_key("lang", "source"), rejected.select("key"))


def _with_quality_flags(
    docs: DataFrame, coverage: float, min_group_size: int
) -> DataFrame:
    stats = docs.select(
        document_key("lang", "source").alias("key"),
        F.xxhash64(F.to_json(F.struct("lang", "source"))).alias("group"),
        F.xxhash64("lang").alias("pool"),
        F.xxhash64("text").alias("content"),
        F.inline(F.array(compute_text_statistics(text_or_empty()))),
    )
    base_failed = F.expr(
        f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
    )
    feature_vector = F.when(~base_failed, F.array(*map(F.expr, FEATURES)))
    stats = materialize(
        stats.withColumns({"base_failed": base_failed, "x": feature_vector})
    )

    group_size = F.count_distinct(F.when(~F.col("base_failed"), F.col("content")))
    small_groups = materialize(
        stats.groupBy("group")
        .agg(group_size.alias("size"))
        .filter(F.col("size") < min_group_size)
    )
    if not small_groups.isEmpty():
        group_key = F.when(F.isnull("size"), F.col("group")).otherwise(F.col("pool"))
        with_sizes = broadcast_or_lookup(stats, small_groups, ["group"], "left")
        stats = materialize(with_sizes.withColumn("group", group_key).drop("size"))

    estimator = RobustCovariance(list(FEATURES.values()), SUPPORT_FRACTION)
    scored = estimator.with_distances(
        stats.withColumn("leeway", _floor_scale()), identity="content", leeway="leeway"
    )
    is_kept = ~F.col("base_failed") & (
        F.col("distance") <= chi_square_quantile(coverage, len(FEATURES))
    )
    return scored.select(
        *stats.drop("group", "pool", "content", "x").columns,
        is_kept.alias("kept"),
        "distance",
    )


def _floor_scale() -> Column:
    """Return the scale factor for each feature's floor, based on text size."""
    sizes = (
        F.greatest(F.expr(_RELATIVE_SIZES.get(feature, "1")), F.lit(1.0))
        for feature in FEATURES
    )
    return F.array(
        *(F.greatest(1 / F.sqrt(size), F.lit(_MIN_FLOOR_SCALE)) for size in sizes)
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated n-grams.

    N-grams are sorted as longs, with a truncated hash in the high bits and the start offset in the low bits. Only
    those with matching hashes are compared as strings.
    """

    def get_ngram(start: Column) -> list[Column]:
        return [words[start + offset] for offset in range(_WINDOW_WORDS)]

    def pack_ngram(start: Column) -> Column:
        return F.shiftleft(F.xxhash64(*get_ngram(start)), _START_BITS) + start

    def unpack_ngram(packed: Column) -> Column:
        start = packed.bitwiseAND(2**_START_BITS - 1).cast("int")
        return F.struct(
            F.concat_ws(" ", *get_ngram(start)).alias("phrase"), start.alias("start")
        )

    packed_ngrams = F.transform(
        F.sequence(F.lit(0), F.size(words) - _WINDOW_WORDS), pack_ngram
    )
    candidates = _filter_colliding_keys(
        packed_ngrams, lambda packed: F.shiftright(packed, _START_BITS)
    )
    repeated = _filter_colliding_keys(
        F.transform(candidates, unpack_ngram), lambda ngram: ngram.phrase
    )
    positions = F.transform(
        repeated,
        lambda ngram: F.array(*(ngram.start + k for k in range(_WINDOW_WORDS))),
    )
    return F.size(F.array_distinct(F.flatten(positions)))


def _filter_colliding_keys(values: Column, key: Callable[[Column], Column]) -> Column:
    """Return the elements whose key occurs more than once. Elements must sort by their key first."""

    def keep_adjacent_duplicates(ordered: Column) -> Column:
        return F.filter(
            ordered,
            lambda x, i: (key(x) == key(F.get(ordered, i - 1)))
            | (key(x) == key(F.get(ordered, i + 1))),
        )

    return let(F.sort_array(values), keep_adjacent_duplicates)
