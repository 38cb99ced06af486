"""Tests for physical plan properties that the queries rely on at scale."""

import pytest

from postingmill.employers.queries import company_group_rollup
from postingmill.market import queries as market
from postingmill.operators.broadcasting import MAX_BROADCAST_BYTES_SETTING
from postingmill.postings import clean
from postingmill.reporting import report
from postingmill.search import saved
from postingmill.search.queries import saved_search_matches, search_phrase_yield
from postingmill.sources.stores import AppendTable
from postingmill.sources.tables import read_table
from tests.helpers import LARGE_DATA_SETTINGS, get_query_plan, recording, settings


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, messy_dir):
    plan = get_query_plan(market.top_cities_in_country(spark, messy_dir))
    assert "EqualTo(country,Germany)" in plan
    assert "ReadSchema: struct<city:string,country:string>" in plan


@pytest.mark.parametrize(
    "query", [market.newest_opportunities, market.low_competition_jobs]
)
def test_top_n_listings_avoid_shuffle(spark, messy_dir, query):
    plan = get_query_plan(query(spark, messy_dir))
    assert "TakeOrderedAndProject" in plan and "Exchange" not in plan


@pytest.mark.parametrize(
    "query", [market.hidden_gems_per_city, market.top_companies_per_country]
)
def test_group_limit_is_applied_before_shuffle(spark, messy_dir, query):
    assert ", Partial" in get_query_plan(query(spark, messy_dir))


def test_clean_shuffles_once_after_partial_aggregation(spark, messy_dir):
    plan = get_query_plan(clean(read_table(spark, messy_dir, "raw_postings")))
    assert plan.count("hashpartitioning") == 1 and "partial_min_by" in plan


@pytest.mark.parametrize("query", [market.summary_stats, market.approx_top_companies])
def test_query_scans_input_once(spark, messy_dir, query):
    assert get_query_plan(query(spark, messy_dir)).count("ReadSchema") == 1


def test_phrases_are_broadcast_only_when_small(spark, messy_dir):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert "BroadcastHashJoin" in get_query_plan(
            search_phrase_yield(spark, messy_dir)
        )
    with settings(spark, LARGE_DATA_SETTINGS):
        assert "Broadcast" not in get_query_plan(search_phrase_yield(spark, messy_dir))


def test_table_read_broadcasts_key_batch_only_when_small(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), "id bigint")
    table.append(spark.range(1_000))
    with settings(spark, {MAX_BROADCAST_BYTES_SETTING: "1000"}):
        assert "BroadcastHashJoin" in get_query_plan(
            table.read(matching=spark.range(10))
        )
        assert "Broadcast" not in get_query_plan(table.read(matching=spark.range(100)))


def test_large_limit_preserves_partial_group_limit_for_other_searches(answer):
    raw = [{"job_id": "1", "job_title": "ab", "posted_at": "2025-01-05"}]
    searches = [
        {"phrases": ["a"], "max_results": 7},
        {"phrases": ["b"], "max_results": 1_000_000},
    ]
    with recording(saved, "leading_rows_each") as calls:
        assert (
            len(answer(saved_search_matches, raw_postings=raw, saved_searches=searches))
            == 2
        )
    assert [", 7, Partial" in get_query_plan(ranking) for *_, ranking in calls] == [
        True,
        True,
    ]
    assert not any("job_title" in ranking.columns for *_, ranking in calls)


def test_report_scans_jobs_five_times(spark, messy_dir):
    jobs = read_table(spark, messy_dir, "stored_jobs")
    options = report.ReportOptions()
    with recording(report, "materialize") as materialize_calls:
        lines = report.build_report_lines(
            jobs, report.compute_report_metrics(jobs, options), options
        )
    assert (
        sum(
            get_query_plan(df).count("ReadSchema")
            for df in [lines, *(call[0] for call in materialize_calls)]
        )
        == 5
    )


def test_small_ownership_hierarchy_rollup_runs_few_spark_jobs(spark, sample_dir):
    sc = spark.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", "owners")
    company_group_rollup(spark, sample_dir).collect()
    sc.setLocalProperty("spark.jobGroup.id", None)
    assert 0 < len(sc.statusTracker().getJobIdsForGroup("owners")) <= 32
