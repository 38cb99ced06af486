"""Compare sketch-based estimates with exact counts."""

import math

import pytest

from postingmill.market import estimates, queries
from postingmill.sources.tables import read_table
from tests.helpers import connect_duckdb, sorted_rows, collect_tuples

EXACT_COUNTS_SQL = (
    "count(*), count(DISTINCT nullif(job_id, '')), count(DISTINCT nullif(company, ''))"
)


def assert_close_counts(result, exact_rows) -> None:
    assert [dtype for _, dtype in result.dtypes] == [
        "date",
        "bigint",
        "bigint",
        "bigint",
    ]
    for actual, exact in zip(sorted_rows(result), sorted_rows(exact_rows), strict=True):
        assert actual[:2] == exact[:2]
        assert actual[2:] == pytest.approx(exact[2:], rel=0.03)


def test_weekly_and_total_counts(spark, data_dir):
    exact = connect_duckdb(data_dir).sql(
        f"SELECT CAST(date_trunc('week', fetched_at) AS DATE) AS week, {EXACT_COUNTS_SQL}"
        " FROM raw_postings GROUP BY ROLLUP (week)"
    )
    assert_close_counts(queries.approx_market_counts(spark, data_dir), exact.fetchall())


def test_rolling_reach(spark, data_dir):
    exact = connect_duckdb(data_dir).sql(
        f"SELECT date, {EXACT_COUNTS_SQL} FROM (SELECT DISTINCT CAST(fetched_at AS DATE) AS date FROM raw_postings)"
        " JOIN raw_postings ON CAST(fetched_at AS DATE) BETWEEN date - 29 AND date GROUP BY date"
    )
    assert_close_counts(queries.approx_rolling_reach(spark, data_dir), exact.fetchall())


def test_late_arriving_records_can_be_summarized_incrementally(spark, messy_dir):
    raw_df = read_table(spark, messy_dir, "raw_postings")
    early_df, late_df = (
        estimates.daily_summaries(raw_df.filter(predicate))
        for predicate in ("ingest_seq < 900", "ingest_seq >= 900")
    )
    expected_df = estimates.rolling_reach(estimates.daily_summaries(raw_df))
    assert sorted_rows(estimates.rolling_reach(early_df.union(late_df))) == sorted_rows(
        expected_df
    )


def test_applicant_quantile_rank_error_is_within_one_percent(spark, data_dir):
    groups = connect_duckdb(data_dir).sql(
        "SELECT country, is_internship, list_sort(list(number)) FROM (SELECT *, try_cast(regexp_extract("
        "replace(applicant_count, ',', ''), '[0-9]+') AS INTEGER) AS number FROM stored_jobs)"
        " WHERE number IS NOT NULL GROUP BY ALL"
    )
    exact = {
        (country, is_internship): values
        for country, is_internship, values in groups.fetchall()
    }
    for country, is_internship, size, *quantiles in collect_tuples(
        queries.approx_applicant_quantiles(spark, data_dir)
    ):
        values = exact.pop((country, is_internship))
        assert size == len(values)
        for q, value in zip((0.25, 0.5, 0.9), quantiles, strict=True):
            assert (
                value
                in values[
                    max(math.floor((q - 0.01) * size), 1)
                    - 1 : math.ceil((q + 0.01) * size)
                ]
            )
    assert not exact


def assert_heavy_hitters(
    heavy_hitters: list[tuple], exact_counts: dict[str, int]
) -> None:
    total = sum(exact_counts.values())
    assert {company for company, *_ in heavy_hitters} >= {
        name for name, count in exact_counts.items() if count >= 0.005 * total
    }
    for company, count, total_records in heavy_hitters:
        assert total_records == total
        assert exact_counts[company] >= 0.004 * total
        assert abs(count - exact_counts[company]) <= 0.001 * total


def test_heavy_hitter_companies(spark, data_dir):
    exact = connect_duckdb(data_dir).sql(
        "SELECT company, count(*) FROM raw_postings WHERE company <> '' GROUP BY ALL"
    )
    assert_heavy_hitters(
        collect_tuples(queries.approx_top_companies(spark, data_dir)),
        dict(exact.fetchall()),
    )


def test_heavy_hitter_companies_when_cardinality_exceeds_sketch_capacity(spark):
    company_expr = "CASE WHEN id % 200 = 0 THEN 'at the limit' WHEN id % 260 = 1 THEN 'below' ELSE string(id % 90001) END"
    raw_df = spark.range(400_000).selectExpr(f"{company_expr} AS company")
    heavy_hitters = collect_tuples(estimates.find_heavy_hitter_companies(raw_df))
    assert_heavy_hitters(
        heavy_hitters, dict(collect_tuples(raw_df.groupBy("company").count()))
    )
    assert len(heavy_hitters) == 1
