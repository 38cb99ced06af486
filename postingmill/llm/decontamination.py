"""Benchmark contamination detection in training documents, using winnowing and only built-in Spark functions.

Documents and benchmark items are fingerprinted by hashing every word n-gram and keeping the minimum hash in each
sliding window. A shared span that covers a full window has the same minimum on both sides, so joining on
fingerprints produces no false negatives. Each hit is then expanded to its candidate passages, which are verified
word for word.
"""

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postingmill.llm.corpus import document_key, let, text_or_empty, exclude_by_key
from postingmill.operators.skew import broadcast_or_lookup
from postingmill.workspace import materialize

# Words are separated by ASCII whitespace, control characters and punctuation. Only A to Z are lowercased.
_SEPARATORS = "".join(chr(code) for code in range(128) if not chr(code).isalnum())


def compute_benchmark_overlap(
    docs: DataFrame, benchmark: DataFrame, passage_words: int = 10, gram_words: int = 6
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_words``, ``n_hit``, ``items`` and a ``contaminated`` flag.

    A passage is ``passage_words`` consecutive words of a benchmark ``text``, or the entire text if it is shorter.
    ``n_hit`` counts the document's words covered by any matching passage, and ``items`` lists the distinct
    ``item_id`` values of those passages, sorted as strings. The n-gram size ``gram_words`` trades off fingerprint
    count against false-positive candidates and does not change the result.

    Null texts in either input have no words, and long texts are not truncated. An item with a null id counts toward
    ``n_hit`` but is omitted from ``items``. Every input row produces an output row, even with a null or duplicate
    id. Other columns are ignored. An empty benchmark flags no documents, and empty ``docs`` produces empty output.
    """
    return _compute_overlap(docs, benchmark, passage_words, gram_words).select(
        "key.doc_id",
        "n_words",
        "n_hit",
        "items",
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, passage_words: int = 10, gram_words: int = 6
) -> DataFrame:
    """Drop the documents flagged by :func:`compute_benchmark_overlap`, preserving all columns."""
    overlap = _compute_overlap(docs, benchmark, passage_words, gram_words)
    return exclude_by_key(
        docs, document_key(), overlap.filter("n_hit > 0").select("key")
    )


def winnow(words: Column, span: int, gram_words: int, distinct: bool = True) -> Column:
    """Return the ``position`` and ``fingerprint`` of the minimum-hash n-gram in every ``span`` consecutive words.

    Ties are broken by leftmost position. With ``distinct``, an n-gram selected by several windows is listed once.
    """
    gram_size = min(gram_words, span)
    window_size = span - gram_size + 1
    offset_bits = window_size.bit_length()

    def hash_grams(hashes: Column) -> Column:
        # Reserve the low bits for the offset within a window, so a single minimum yields both hash and position.
        return _map_sliding_windows(
            hashes,
            gram_size,
            lambda _, *gram: F.shiftleft(F.xxhash64(F.lit(span), *gram), offset_bits),
        )

    def find_min_position(start: Column, *gram_hashes: Column) -> Column:
        packed = [gram_hash + offset for offset, gram_hash in enumerate(gram_hashes)]
        return (
            start + F.least(*packed).bitwiseAND(2**offset_bits - 1).cast("int")
            if window_size > 1
            else start
        )

    def select_fingerprints(gram_hashes: Column) -> Column:
        positions = _map_sliding_windows(gram_hashes, window_size, find_min_position)
        return F.transform(
            F.array_distinct(positions) if distinct else positions,
            lambda position: F.struct(
                position.alias("position"), gram_hashes[position].alias("fingerprint")
            ),
        )

    return let(
        let(F.transform(words, lambda word: F.xxhash64(word)), hash_grams),
        select_fingerprints,
    )


def _compute_overlap(
    docs: DataFrame, benchmark: DataFrame, passage_words: int, gram_words: int
) -> DataFrame:
    if passage_words < 1 or gram_words < 1:
        raise ValueError("Passages and grams need at least one word.")
    items = benchmark.select(
        F.col("item_id").cast("string"), _words().alias("words")
    ).filter("size(words) > 0")
    # Short items need a lower winnowing guarantee threshold. Rounding it down to a power of two limits the number of
    # distinct thresholds.
    rounded_down = F.expr("shiftleft(1, length(bin(size(words))) - 1)")
    items = items.withColumn(
        "span",
        F.when(F.size("words") >= passage_words, passage_words).otherwise(rounded_down),
    )
    spans = sorted(items.agg(F.collect_set("span")).first()[0]) or [passage_words]
    passages = materialize(_index_passages(items, spans, passage_words, gram_words))

    texts = docs.select(document_key().alias("key"), "text")
    scanned = materialize(_scan_for_fingerprints(texts, passages, spans, gram_words))
    passage_items = passages.select("passage", "item_id").distinct()
    matches = broadcast_or_lookup(
        _expand_hits(texts, scanned), passage_items, ["passage"]
    )
    matched_positions = F.flatten(
        F.collect_set(F.sequence("start", F.col("start") + F.col("length") - 1))
    )
    totals = matches.groupBy("key").agg(
        F.size(F.array_distinct(matched_positions)).alias("n_hit"),
        F.sort_array(F.collect_set("item_id")).alias("items"),
    )
    return broadcast_or_lookup(
        scanned.filter(F.isnotnull("n_words")), materialize(totals), ["key"], "left"
    ).select(
        "key",
        F.col("n_words").cast("long"),
        F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("items", F.array()).alias("items"),
    )


def _index_passages(
    items: DataFrame, spans: list[int], passage_words: int, gram_words: int
) -> DataFrame:
    """Return each benchmark passage with its ``length``, ``fingerprint`` and the ``offset`` of that n-gram in it."""
    words, start = F.col("words"), F.col("start")
    fingerprints = F.coalesce(
        *(
            F.when(F.col("span") == span, winnow(words, span, gram_words, False))
            for span in spans
        )
    )
    length = F.least(F.size(words), F.lit(passage_words))
    fingerprinted = items.select("item_id", "words", fingerprints.alias("choices"))
    return (
        fingerprinted.select(
            "item_id", "words", F.posexplode_outer("choices").alias("start", "gram")
        )
        .filter(start + length <= F.size(words))
        .select(
            "item_id",
            "gram.fingerprint",
            (F.col("gram.position") - start).alias("offset"),
            length.alias("length"),
            _extract_passage(words, start, length),
        )
    )


def _scan_for_fingerprints(
    texts: DataFrame, passages: DataFrame, spans: list[int], gram_words: int
) -> DataFrame:
    """Return one ``n_words`` row per text, plus one row per fingerprint it shares with the benchmark.

    ``shapes`` holds the offset and length of each passage with that fingerprint.
    """

    def build_entries(words: Column) -> Column:
        # A sentinel entry with a null fingerprint carries the word count, which avoids a second pass over all texts.
        count_entry = F.struct(
            F.size(words).alias("position"),
            F.lit(None).cast("long").alias("fingerprint"),
        )
        return F.concat(
            F.array(count_entry), *(winnow(words, span, gram_words) for span in spans)
        )

    shapes = passages.groupBy("fingerprint").agg(
        F.collect_set(F.struct("offset", "length")).alias("shapes")
    )
    grams = broadcast_or_lookup(
        texts.select("key", F.inline(let(_words(), build_entries))),
        shapes,
        ["fingerprint"],
        "left",
    )
    is_count_row = F.isnull("fingerprint")
    return grams.filter(is_count_row | F.isnotnull("shapes")).select(
        "key",
        F.when(is_count_row, F.col("position")).alias("n_words"),
        "position",
        "shapes",
    )


def _expand_hits(texts: DataFrame, scanned: DataFrame) -> DataFrame:
    """Extract the candidate passages around each fingerprint hit for exact matching against the benchmark."""
    candidate = F.struct((F.col("position") - F.col("offset")).alias("start"), "length")
    hits = scanned.select("key", "position", F.inline("shapes")).filter(
        "position >= offset"
    )
    candidates = materialize(
        hits.groupBy("key").agg(F.collect_set(candidate).alias("candidates"))
    )

    def extract_candidates(words: Column) -> Column:
        in_bounds = F.filter(
            "candidates", lambda hit: hit.start + hit.length <= F.size(words)
        )
        return F.transform(
            in_bounds,
            lambda hit: hit.withField(
                "passage", _extract_passage(words, hit.start, hit.length)
            ),
        )

    return broadcast_or_lookup(texts, candidates, ["key"]).select(
        "key", F.inline(let(_words(), extract_candidates))
    )


def _words() -> Column:
    from_chars = string.ascii_uppercase + _SEPARATORS
    to_chars = string.ascii_lowercase + " " * len(_SEPARATORS)
    return F.array_remove(
        F.split(F.translate(text_or_empty(), from_chars, to_chars), " "), ""
    )


def _extract_passage(words: Column, start: Column, length: Column) -> Column:
    return F.array_join(
        F.transform(F.sequence(start, start + length - 1), lambda i: words[i]), " "
    ).alias("passage")


def _map_sliding_windows(
    values: Column, width: int, func: Callable[..., Column]
) -> Column:
    """Apply ``func(start, *window_values)`` to each sliding window of ``width`` array elements."""
    starts = F.when(
        F.size(values) >= width, F.sequence(F.lit(0), F.size(values) - width)
    ).otherwise(F.array())
    return F.transform(
        starts,
        lambda start: func(start, *(values[start + offset] for offset in range(width))),
    )
