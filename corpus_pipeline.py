"""Corpus preprocessing pipeline: filter, deduplicate, decontaminate and tokenize raw documents.

Each stage consumes the previous stage's output. Results are checkpointed as Parquet in the shared directory
and read back, so losing an executor only requires recomputing part of one stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postingmill.llm.byte_bpe import encode_texts
from postingmill.llm.corpus import read_corpus_table
from postingmill.llm.decontamination import drop_contaminated
from postingmill.llm.quality_rules import drop_low_quality
from postingmill.llm.simhash import drop_near_duplicates
from postingmill.llm.suffix_dedup import find_duplicate_passages
from postingmill.sources.tables import overwrite_table
from postingmill.workspace import new_temp_path


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, short, repetitive or an outlier for its language and source."""
    return drop_low_quality(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the lowest id in each group (nulls last)."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every 100-byte substring that occurs earlier in the corpus and recompute ``n_chars``.

    A document is dropped only if all of its text is removed. Null and empty texts are left unchanged.
    """
    return (
        find_duplicate_passages(docs, min_length=100)
        .apply()
        .withColumn("n_chars", F.length("text").cast("long"))
    )


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item. Null and empty texts are kept."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token ids and the SHA-256 of the decoded bytes. Null text yields no tokens."""
    encoded = encode_texts(docs, decode=True)
    return encoded.select(
        "doc_id",
        "n_tokens",
        "token_ids",
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("simhash_near_dedup", remove_near_copies),
    ("suffix_array_dedup", cut_repeated_passages),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in a data directory.

    Every stage except the last preserves its input columns, regardless of name. Empty input yields empty output.
    """
    checkpoint_dir = new_temp_path(spark, "corpus")
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = overwrite_table(stage(spark, docs, sf_dir), f"{checkpoint_dir}/{name}")
    return docs
