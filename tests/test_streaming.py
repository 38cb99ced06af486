"""Tests that streaming results are independent of batch boundaries, arrival order and restarts."""

import os
import random
from pathlib import Path

import pytest

from postingmill.operators.broadcasting import MAX_BROADCAST_BYTES_SETTING
from postingmill.sources.landing import stream_landing_folder
from postingmill.sources.tables import stream_table
from postingmill.streaming import alerts, loading, queries, summaries
from tests import made_up
from tests.by_hand import at, fill_required_columns
from tests.helpers import (
    LARGE_DATA_SETTINGS,
    assert_matches_reference_sql,
    sorted_rows,
    recording,
    settings,
    collect_tuples,
)

ORDER_DEPENDENT_QUERIES = [
    queries.stream_clean_postings,
    queries.stream_posting_trends,
    queries.stream_hiring_bursts,
    queries.stream_competition_alerts,
    queries.stream_search_alerts,
]
ORDER_INDEPENDENT_QUERIES = [
    queries.stream_landed_files,
    queries.stream_upsert_latest,
    queries.stream_country_breakdown,
    queries.stream_closed_postings,
    queries.stream_run_deliveries,
]


@pytest.fixture(autouse=True)
def few_partitions(spark):
    with settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield


def write_input_batch(
    data_dir: Path, tables: dict[str, list[dict]], batch_index: int, num_batches: int
) -> None:
    """Write one of `num_batches` slices of each table as a new Parquet file."""
    for name, rows in tables.items():
        path = data_dir / f"{name}.parquet" / f"{batch_index}.parquet"
        made_up.write_rows(
            path,
            name,
            rows[
                batch_index
                * len(rows)
                // num_batches : (batch_index + 1)
                * len(rows)
                // num_batches
            ],
        )
        os.utime(path, (1_700_000_000 + batch_index,) * 2)


def build_skewed_search_data() -> dict[str, list[dict]]:
    """Build skewed data for 200 runs, each logged twice. Search 2 and run IDs >= 200 are referenced but undefined."""
    run_ids = [0] * 400 + [*range(210)]
    records = [
        {"run_id": run_id, "job_id": str(n % 250), "job_title": "Data Intern"}
        for n, run_id in enumerate(run_ids)
    ]
    return {
        "raw_postings": fill_required_columns("raw_postings", records),
        "scrape_runs": fill_required_columns(
            "scrape_runs",
            [{"run_id": run_id, "search_id": run_id % 3} for run_id in range(200)] * 2,
        ),
        "saved_searches": fill_required_columns(
            "saved_searches", [{"phrases": ["sales", "INTERN", "data"]}] * 2
        ),
    }


def test_search_alerts_replicate_phrases_only_for_skewed_run(spark, tmp_path):
    data_dir = made_up.write_tables(tmp_path, build_skewed_search_data())
    with settings(spark, LARGE_DATA_SETTINGS), recording(
        alerts, "salted_join"
    ) as join_calls:
        result_df = queries.stream_search_alerts(spark, data_dir)
    [(_, run_phrases_df, _, num_salts, _)] = join_calls
    assert collect_tuples(run_phrases_df.filter(num_salts > 1).select("run_id")) == [
        (0,)
    ]
    assert_matches_reference_sql(result_df, queries.stream_search_alerts, data_dir)


def test_search_alerts_skip_salted_join_for_many_runs_of_few_searches(spark, tmp_path):
    data_dir = made_up.write_tables(tmp_path, build_skewed_search_data())
    with settings(spark, {MAX_BROADCAST_BYTES_SETTING: "5000"}), recording(
        alerts, "salted_join"
    ) as join_calls:
        result_df = queries.stream_search_alerts(spark, data_dir)
    assert not join_calls
    assert_matches_reference_sql(result_df, queries.stream_search_alerts, data_dir)


def test_postings_close_and_reopen_as_event_time_advances(spark, tmp_path):
    tables = made_up.generate_dirty_tables(seed=3)
    sorted_input = {
        "raw_postings": sorted(
            tables.pop("raw_postings"), key=lambda row: row["fetched_at"]
        )
    }
    write_input_batch(tmp_path, tables, 0, 1)
    job = summaries.ClosedPostings(spark, str(tmp_path / "output"))
    closed_ids_by_batch = []
    for batch_index in range(4):
        write_input_batch(tmp_path, sorted_input, batch_index, 5)
        result_df = job.catch_up(stream_table(spark, str(tmp_path), "raw_postings"))
        assert_matches_reference_sql(
            result_df, queries.stream_closed_postings, tmp_path
        )
        closed_ids_by_batch.append(set(collect_tuples(result_df.select("job_id"))))
    assert any(
        earlier - later
        for earlier, later in zip(closed_ids_by_batch, closed_ids_by_batch[1:])
    )


def test_late_posting_merges_bursts_across_week_boundary(spark, tmp_path):
    timestamps = [
        "2025-01-05 23:00",
        "2025-01-05 23:30",
        "2025-01-06 00:30",
        "2025-01-06 01:00:01",
        "2025-01-06 00:00",
    ]
    raw_postings = fill_required_columns(
        "raw_postings",
        [{"job_id": ts, "company": "X", "posted_at": ts} for ts in timestamps],
    )
    for batch_index in range(2):
        write_input_batch(tmp_path, {"raw_postings": raw_postings}, batch_index, 2)
    bursts_df = queries.stream_hiring_bursts(spark, str(tmp_path), files_per_batch=1)
    assert collect_tuples(bursts_df) == [("X", at(5, hours=23), at(6, minutes=30), 4)]


def test_running_stream_ingests_new_json_files(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    job = loading.FileLoader(spark, str(tmp_path / "output"))
    streaming_query = job.start(
        stream_landing_folder(spark, str(landing_dir)), every="1 second"
    )
    try:
        # Both files are synthetic; the second is deliberately truncated.
        for name, content in {
            "a": '[{"job_id": 1}, {"job_id": "2"}]',
            "b": '[{"job_id": 3}, {',
        }.items():
            (tmp_path / name).write_text(content)
            (tmp_path / name).rename(landing_dir / f"{name}.json")
            streaming_query.processAllAvailable()
    finally:
        streaming_query.stop()
    assert sorted_rows(job.read().select("position", "job_id")) == [(0, "1"), (1, "2")]
    assert collect_tuples(job.quarantine.read().select("content")) == [
        ('[{"job_id": 3}, {',)
    ]
    assert job.read().first().file_id < job.quarantine.read().first().file_id


def test_only_records_from_unlogged_runs_remain_pending(spark, messy_dir, tmp_path):
    job = loading.SuccessfulRunRecordsJob(spark, str(tmp_path))
    job.catch_up(
        stream_table(spark, messy_dir, "raw_postings"),
        stream_table(spark, messy_dir, "scrape_runs"),
    )
    assert sorted_rows(job.waiting.read().select("run_id").distinct()) == [
        (40,),
        (41,),
        (42,),
        (43,),
    ]
