"""Entry points for streaming jobs over a data directory. Each processes the available files and returns its table.

When called again with the same ``output``, a job resumes from its checkpoint and reads only new files. Without
``output`` it starts from scratch in a new directory on shared storage. A backlog is processed ``files_per_batch``
files at a time, oldest first, and progress is checkpointed after each micro-batch.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from postingmill.sources.tables import (
    table_exists,
    read_table,
    read_tables,
    stream_table,
)
from postingmill.streaming import alerts, loading, summaries
from postingmill.streaming.job import StreamJob
from postingmill.workspace import new_temp_path

FILES_PER_BATCH = 1_000


def _run_available_now(
    job_factory: Callable[..., StreamJob],
    spark: SparkSession,
    data_dir: str,
    output: str,
    files_per_batch: int,
    *table_names: str,
) -> DataFrame:
    streams = [
        stream_table(spark, data_dir, table_name, files_per_batch)
        for table_name in table_names
    ]
    return job_factory(spark, output or new_temp_path(spark, "stream")).catch_up(
        *streams
    )


def stream_landed_files(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str = "",
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Append records from JSON files as they land, quarantining unreadable files."""
    return _run_available_now(
        loading.FileLoader, spark, data_dir, output, files_per_batch, "landed_files"
    )


def stream_clean_postings(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str = "",
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Deduplicate, clean and append postings as they arrive."""
    return _run_available_now(
        loading.CleanPostingsJob,
        spark,
        data_dir,
        output,
        files_per_batch,
        "raw_postings",
    )


def stream_upsert_latest(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str = "",
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Upsert the latest state of each posting."""
    return _run_available_now(
        loading.UpsertLatestJob,
        spark,
        data_dir,
        output,
        files_per_batch,
        "raw_postings",
    )


def stream_run_deliveries(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str = "",
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Emit records once their run is logged as succeeded."""
    return _run_available_now(
        loading.SuccessfulRunRecordsJob,
        spark,
        data_dir,
        output,
        files_per_batch,
        "raw_postings",
        "scrape_runs",
    )


def stream_posting_trends(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str = "",
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Maintain daily posting counts, including late-arriving postings."""
    return _run_available_now(
        summaries.PostingTrends,
        spark,
        data_dir,
        output,
        files_per_batch,
        "raw_postings",
    )


def stream_country_breakdown(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str = "",
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Maintain posting counts by country, adjusting them when a posting's country or flags change."""
    return _run_available_now(
        summaries.CountryBreakdown,
        spark,
        data_dir,
        output,
        files_per_batch,
        "raw_postings",
    )


def stream_closed_postings(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str = "",
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Maintain a table of closed postings: those not seen for two weekly runs."""
    return _run_available_now(
        summaries.ClosedPostings,
        spark,
        data_dir,
        output,
        files_per_batch,
        "raw_postings",
    )


def stream_hiring_bursts(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str = "",
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Maintain a table of hiring bursts: three or more postings published by one company in quick succession."""
    return _run_available_now(
        summaries.HiringBursts, spark, data_dir, output, files_per_batch, "raw_postings"
    )


def stream_competition_alerts(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str = "",
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Announce when a posting passes 50 applicants."""
    return _run_available_now(
        alerts.CompetitionAlerts,
        spark,
        data_dir,
        output,
        files_per_batch,
        "raw_postings",
    )


def stream_search_alerts(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str = "",
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Emit one alert per saved search for each fetched posting that matches its phrases."""
    runs_df, searches_df = read_tables(spark, data_dir, "scrape_runs", "saved_searches")
    raw_df = (
        read_table(spark, data_dir, "raw_postings")
        if table_exists(spark, data_dir, "raw_postings")
        else None
    )
    job_factory = partial(
        alerts.SearchAlerts, log=runs_df, searches=searches_df, arrived=raw_df
    )
    return _run_available_now(
        job_factory, spark, data_dir, output, files_per_batch, "raw_postings"
    )
