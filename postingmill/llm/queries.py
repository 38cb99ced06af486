"""Queries that apply the corpus operators to the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postingmill.llm.byte_bpe import encode_texts
from postingmill.llm.chunk_dedup import find_duplicate_chunks
from postingmill.llm.corpus import read_corpus_table
from postingmill.llm.decontamination import compute_benchmark_overlap
from postingmill.llm.html_extraction import extract_main_text
from postingmill.llm.pairwise_quality import score_quality
from postingmill.llm.quality_rules import evaluate_quality
from postingmill.llm.simhash import cluster_near_duplicates
from postingmill.llm.suffix_dedup import find_duplicate_passages
from postingmill.llm.token_attribution import attribute_tokens
from postingmill.llm.warc import read_archives, resolve_revisits, write_archives
from postingmill.workspace import new_temp_path


def quality_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's text statistics and flag outliers within its language and source."""
    return evaluate_quality(read_corpus_table(spark, data_dir, "documents"))


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's BPE token count, with digests of the token ids and the decoded bytes."""
    return encode_texts(
        read_corpus_table(spark, data_dir, "documents"), decode=True
    ).select(
        "doc_id",
        "n_tokens",
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document covered by benchmark 10-grams, and summarize the matching items."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return compute_benchmark_overlap(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate cluster."""
    return cluster_near_duplicates(read_corpus_table(spark, data_dir, "documents"))


def archive_round_trip(
    spark: SparkSession, data_dir: str, *, output: str = ""
) -> DataFrame:
    """Write the pages as WARC archives to a new directory, then read them back and return each page's record."""
    path = output or new_temp_path(spark, "archives")
    write_archives(read_corpus_table(spark, data_dir, "pages"), path)
    return resolve_revisits(read_archives(spark, path)).select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "n_segments",
        "problem",
    )


def chunk_deduplication(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen runs of content-defined chunks, returning each document's text and removal counts."""
    report = find_duplicate_chunks(
        read_corpus_table(spark, data_dir, "documents")
    ).report()
    return report.select("doc_id", "n_bytes", "n_removed", "n_spans", "text")


def suffix_deduplication(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes covered by previously seen 100-byte substrings, and hash the remaining content."""
    report = find_duplicate_passages(
        read_corpus_table(spark, data_dir, "documents")
    ).report()
    return report.select(
        "doc_id",
        "n_bytes",
        "n_removed",
        "n_spans",
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def paragraph_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each document as a whole and count the tokens per paragraph."""
    return attribute_tokens(read_corpus_table(spark, data_dir, "documents"))


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, removing menus, ads, comments and other boilerplate."""
    return extract_main_text(read_corpus_table(spark, data_dir, "pages"))


def pairwise_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, holding out the labels for 25% of the ids from training."""
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    is_held_out = (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)
    scored = score_quality(docs, labels.filter(~is_held_out))
    return scored.select("doc_id", is_held_out.alias("held_out"), "score", "predicted")
