"""Search queries over the tables in a data directory."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from postingmill.search import coverage, saved, titles
from postingmill.sources.tables import read_table, read_tables


def search_titles(
    spark: SparkSession,
    data_dir: str,
    *,
    keywords: Sequence[str] = (
        "Product Manager",
        "pro_uct%intern",
        "women's",
        "b2b\\b2c",
    ),
) -> DataFrame:
    """Return all postings whose title contains a keyword. Case-insensitive; supports SQL wildcards."""
    return titles.search_keywords(read_table(spark, data_dir, "stored_jobs"), keywords)


def ranked_title_search(
    spark: SparkSession,
    data_dir: str,
    *,
    words: Sequence[str] = ("product", "manager", "intern"),
    limit: int = 100,
) -> DataFrame:
    """Return the top postings ranked by title relevance to ``words``."""
    return titles.rank_by_relevance(
        read_table(spark, data_dir, "stored_jobs"), words, limit
    )


def rising_title_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare title term frequencies in the last four weeks with the previous four."""
    return titles.trending_terms(read_table(spark, data_dir, "stored_jobs"))


def similar_internships(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each internship, return up to five with similar titles at other companies in the same country."""
    return titles.similar_internships(read_table(spark, data_dir, "stored_jobs"))


def saved_search_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each saved search's latest matches across all postings."""
    return saved.get_latest_matches(
        *read_tables(spark, data_dir, "raw_postings", "saved_searches")
    )


def search_phrase_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the postings that match each saved phrase, including phrases with no matches."""
    return saved.count_phrase_matches(
        *read_tables(spark, data_dir, "stored_jobs", "saved_searches")
    )


def best_search_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Greedily select up to 14 saved phrases to maximize internship coverage."""
    return saved.select_max_coverage_phrases(
        *read_tables(spark, data_dir, "stored_jobs", "saved_searches")
    )


def run_over_run_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the postings added or removed between consecutive successful runs of each search."""
    return coverage.run_changes(
        *read_tables(spark, data_dir, "raw_postings", "scrape_runs")
    )


def discovery_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize posting age at first fetch for each search."""
    return coverage.discovery_lag(
        *read_tables(spark, data_dir, "raw_postings", "scrape_runs")
    )


def search_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of searches whose fetched postings overlap."""
    return coverage.search_overlap(
        *read_tables(spark, data_dir, "raw_postings", "scrape_runs")
    )


def search_exclusive_finds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the postings unique to each search, to help decide which searches to cancel."""
    return coverage.count_exclusive_postings(
        *read_tables(spark, data_dir, "raw_postings", "scrape_runs")
    )
