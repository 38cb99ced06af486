"""Removal of byte spans from documents, shared by both passage deduplication methods."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postingmill.llm.corpus import let, text_or_empty, unique_column_name, utf8_bytes
from postingmill.operators.broadcasting import disable_broadcast

_MAX_DOC_ID = 2**63 - 1


def document_sort_key(ids_are_unique: bool = False) -> Column:
    """Build the corpus sort key: ``doc_id`` with nulls last, then a text hash as tiebreaker unless ids are unique."""
    doc_id = F.coalesce(F.col("doc_id").cast("long"), F.lit(_MAX_DOC_ID))
    variant = F.lit(0).cast("long") if ids_are_unique else F.xxhash64("text")
    return F.struct(doc_id.alias("doc_id"), variant.alias("variant"))


def get_sorted_texts(docs: DataFrame, sort_key: Column) -> DataFrame:
    """Return each document's sort key fields and its UTF-8 bytes as ``data``.

    Rows are sorted within partitions, so a retried task builds the same batches regardless of input row order.
    """
    texts = docs.select(sort_key.alias("place"), utf8_bytes().alias("data")).select(
        "place.*", "data"
    )
    return texts.sortWithinPartitions("doc_id", "variant")


@dataclass(frozen=True)
class DocumentSpans:
    """UTF-8 byte spans to remove from ``docs``.

    ``spans`` has the two fields of the document sort key ``place`` and a half-open range from ``start`` to ``end``.
    Adjacent or overlapping spans are merged into a run, and runs of at least ``min_run`` bytes are removed.
    """

    docs: DataFrame
    place: Column
    spans: DataFrame
    min_run: int = 1

    def report(self) -> DataFrame:
        """Return each input row's ``doc_id``, byte and span counts, ``removed`` runs and remaining content.

        ``kept`` holds the remaining bytes. ``text`` is the same content without characters split by a run boundary.
        """
        removed = F.col("removed")
        return self._with_runs(self.docs.select("doc_id", "text"), "removed").select(
            "doc_id",
            F.octet_length(text_or_empty()).cast("long").alias("n_bytes"),
            _total_length(removed).alias("n_removed"),
            F.size(removed).cast("long").alias("n_spans"),
            removed,
            _remove_spans(removed, whole_characters=False).cast("binary").alias("kept"),
            _remove_spans(removed, whole_characters=True).alias("text"),
        )

    def apply(self) -> DataFrame:
        """Remove the runs from ``text``, preserving other columns. Drop documents whose entire text is removed."""
        runs_name = unique_column_name(self.docs, "removed")
        removed = F.col(runs_name)
        is_unchanged = F.size(removed) == 0
        return (
            self._with_runs(self.docs, runs_name)
            .filter(is_unchanged | (_total_length(removed) < F.octet_length("text")))
            .withColumn(
                "text",
                F.when(is_unchanged, F.col("text")).otherwise(
                    _remove_spans(removed, whole_characters=True)
                ),
            )
            .drop(runs_name)
        )

    def excerpts(self) -> DataFrame:
        """Return one row per run, with its document's sort key fields, its ``start`` and its bytes as ``data``."""

        def extract_runs(data: Column) -> Column:
            return F.transform(
                "runs",
                lambda run: run.withField(
                    "data", _slice_bytes(data, run.start, run.end)
                ),
            )

        keyed = self._with_runs(self.docs.select("doc_id", "text"), "runs").withColumn(
            "place", self.place
        )
        return (
            keyed.filter("size(runs) > 0")
            .select("place.*", F.inline(let(utf8_bytes(), extract_runs)))
            .drop("end")
        )

    def _with_runs(self, docs: DataFrame, runs_name: str) -> DataFrame:
        key_name = unique_column_name(docs, "owner")
        # The collected set is bounded, since a document's length limits its number of distinct spans.
        spans_by_doc = self.spans.groupBy(
            F.struct("doc_id", "variant").alias(key_name)
        ).agg(F.collect_set(F.struct("start", "end")).alias("spans"))
        runs = let(
            F.sort_array("spans.start"),
            lambda starts: let(F.sort_array("spans.end"), _make_span_merger(starts)),
        )
        long_runs = spans_by_doc.select(
            key_name,
            F.filter(runs, lambda run: run.end - run.start >= self.min_run).alias(
                runs_name
            ),
        )
        joined = docs.join(
            disable_broadcast(long_runs), self.place == F.col(key_name), "left"
        )
        return joined.withColumn(runs_name, F.coalesce(runs_name, F.array())).drop(
            key_name
        )


def _make_span_merger(starts: Column) -> Callable[[Column], Column]:
    # With starts and ends sorted independently, there is a gap wherever a start exceeds the previous end.
    return lambda ends: F.zip_with(
        F.filter(starts, lambda start, i: (i == 0) | (start > F.get(ends, i - 1))),
        F.filter(
            ends, lambda end, i: (i == F.size(ends) - 1) | (F.get(starts, i + 1) > end)
        ),
        lambda start, end: F.struct(start.alias("start"), end.alias("end")),
    )


def _total_length(runs: Column) -> Column:
    return F.aggregate(
        runs, F.lit(0).cast("long"), lambda total, run: total + run.end - run.start
    )


def _remove_spans(runs: Column, whole_characters: bool) -> Column:
    def concat_segments(data: Column) -> Column:
        def extract_segment(start: Column, end: Column) -> Column:
            if whole_characters:
                start = _align_to_char_boundary(data, start, +1)
                end = _align_to_char_boundary(data, end, -1)
            return _slice_bytes(data, start, end).cast("string")

        starts = F.concat(F.array(F.lit(0)), runs.end)
        ends = F.concat(runs.start, F.array(F.length(data)))
        return F.array_join(F.zip_with(starts, ends, extract_segment), "")

    return let(utf8_bytes(), concat_segments)


def _slice_bytes(data: Column, start: Column, end: Column) -> Column:
    return F.substring(data, start + 1, F.greatest(end - start, F.lit(0)))


def _align_to_char_boundary(data: Column, offset: Column, direction: int) -> Column:
    boundary = offset + 3 * direction
    for distance in (2, 1, 0):
        candidate = offset + distance * direction
        is_continuation_byte = F.substring(data, candidate + 1, 1).between(
            F.lit(b"\x80"), F.lit(b"\xbf")
        )
        boundary = F.when(is_continuation_byte, boundary).otherwise(candidate)
    return boundary
