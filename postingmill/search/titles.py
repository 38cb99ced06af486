"""Title search and term statistics for the jobs table."""

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postingmill.functions.text import contains_any, matches_keyword, word_set, words
from postingmill.functions.times import max_subquery
from postingmill.market.listings import newest_first
from postingmill.operators.neighbours import find_nearest_sets
from postingmill.operators.picking import top_rows

# Standard BM25 parameters: term frequency saturation (k1) and document length normalization (b).
_BM25_K1 = 1.2
_BM25_B = 0.75


def search_keywords(jobs: DataFrame, keywords: Sequence[str]) -> DataFrame:
    """Return the postings whose title contains each ``keyword``, newest first. ``%`` and ``_`` are wildcards."""
    matched = [
        F.when(matches_keyword(F.col("lowered"), keyword), keyword)
        for keyword in dict.fromkeys(keywords)
    ]
    return (
        jobs.withColumn("lowered", F.lower("title"))
        .withColumn("keyword", F.explode(F.array(*matched).cast("array<string>")))
        .filter(F.isnotnull("keyword"))
        .orderBy("keyword", *newest_first())
        .select("keyword", "title", "company", "city", "country", "posted_date")
    )


def rank_by_relevance(
    jobs: DataFrame, query_terms: Sequence[str], limit: int = 100
) -> DataFrame:
    """Return the top postings by BM25 title score. Query terms may appear anywhere in the title, in any order."""
    terms = list(dict.fromkeys(term.lower() for term in query_terms))
    doc_length = F.size("words")
    doc_count, total_length, *doc_freqs = (
        jobs.filter(F.isnotnull("title"))
        .select(words("title").alias("words"))
        .agg(
            F.count_if(doc_length > 0),
            F.sum(doc_length),
            *(F.count_if(F.array_contains("words", t)) for t in terms)
        )
        .first()
    )
    avg_doc_length = total_length / doc_count if doc_count else 1.0

    def score_term(term: str, doc_freq: int) -> Column:
        idf = math.log(1 + (doc_count - doc_freq + 0.5) / (doc_freq + 0.5))
        term_freq = doc_length - F.size(F.array_remove("words", term))
        length_norm = _BM25_K1 * (1 - _BM25_B + _BM25_B * doc_length / avg_doc_length)
        return idf * (_BM25_K1 + 1) * term_freq / (term_freq + length_norm)

    scored = (
        jobs.filter(contains_any("title", terms))
        .withColumn("words", words("title"))
        .withColumn("score", sum(map(score_term, terms, doc_freqs), F.lit(0.0)))
    )
    # Titles that contain a term only as part of a longer word score 0. They sort last and are filtered out.
    sort_keys = [F.col("score") == 0, F.round("score", 6).desc(), "ingest_seq"]
    top_matches = top_rows(scored, sort_keys, limit).filter("score > 0")
    return top_matches.select(
        "position", "ingest_seq", "job_id", "title", "company", "score"
    )


def trending_terms(
    jobs: DataFrame, period_days: int = 28, min_postings: int = 5
) -> DataFrame:
    """Count postings per title term in the latest and prior periods, and compute the smoothed lift in its share."""
    age_days = F.datediff(max_subquery(jobs, "posted_date"), "posted_date")
    period_jobs = jobs.filter(age_days < 2 * period_days).select(
        "title", (age_days < period_days).alias("recent")
    )
    counts = [
        F.count_if("recent").alias("recent_count"),
        F.count_if(~F.col("recent")).alias("prior_count"),
    ]
    recent_total, prior_total = period_jobs.agg(*counts).first()

    lift = ((F.col("recent_count") + 1) / (recent_total + 1)) / (
        (F.col("prior_count") + 1) / (prior_total + 1)
    )
    return (
        period_jobs.withColumn("word", F.explode(F.array_distinct(words("title"))))
        .groupBy("word")
        .agg(*counts)
        .filter(F.col("recent_count") + F.col("prior_count") >= min_postings)
        .withColumn("lift", lift)
    )


def similar_internships(
    jobs: DataFrame, top_k: int = 5, min_similarity: Fraction = Fraction(1, 2)
) -> DataFrame:
    """Find each internship's nearest neighbours by title similarity at other companies in the same country."""
    internships = jobs.filter("is_internship").dropna(
        subset=["country", "company", "title"]
    )
    token_sets = internships.select(
        F.col("ingest_seq").alias("id"),
        F.col("country").alias("block"),
        F.xxhash64("company").alias("owner"),
        word_set("title").alias("words"),
    )
    return find_nearest_sets(token_sets, top_k, min_similarity).toDF(
        "ingest_seq", "similar_seq", "similarity"
    )
