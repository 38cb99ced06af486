"""Check that every query with a SQL definition exactly matches the result of that SQL in DuckDB."""

import pytest

from postingmill.catalog import all_queries, sql_definition
from tests.helpers import LARGE_DATA_SETTINGS, assert_matches_reference_sql, settings

parametrize_sql_queries = pytest.mark.parametrize(
    "query",
    [
        pytest.param(query, id=name)
        for name, query in all_queries().items()
        if sql_definition(query)
    ],
)


@parametrize_sql_queries
def test_on_sample_data(spark, sample_dir, query):
    assert_matches_reference_sql(query(spark, sample_dir), query, sample_dir)


@parametrize_sql_queries
def test_on_dirty_data_with_skewed_keys(spark, messy_dir, query):
    with settings(spark, LARGE_DATA_SETTINGS):
        assert_matches_reference_sql(query(spark, messy_dir), query, messy_dir)


@parametrize_sql_queries
def test_on_empty_tables(spark, empty_dir, query):
    assert_matches_reference_sql(query(spark, empty_dir), query, empty_dir)


@pytest.mark.parametrize(
    "spoil",
    [
        lambda df: df.limit(3),
        lambda df: df.orderBy("job_count"),
        lambda df: df.fillna(""),
        lambda df: df.withColumn("job_count", df.job_count.cast("int")),
    ],
    ids=["missing_rows", "wrong_order", "empty_for_null", "wrong_type"],
)
def test_comparison_detects_incorrect_result(spark, messy_dir, spoil):
    query = all_queries()["country_breakdown"]
    with pytest.raises(AssertionError):
        assert_matches_reference_sql(spoil(query(spark, messy_dir)), query, messy_dir)
