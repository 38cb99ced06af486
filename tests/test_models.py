"""Tests that models beat baselines on held-out rows, avoid data leakage and handle unusable input."""

import re
from datetime import timedelta
from itertools import product

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from postingmill.models import classifiers, closing, forecast, queries, regressions
from postingmill.schemas import JOBS
from postingmill.sources.tables import read_table, read_tables
from tests.helpers import create_df, collect_tuples
from tests.made_up import END_TIME


def to_pandas(df) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def validate_and_add_labels(
    predictions: pd.DataFrame, data_dir: str, label_col: str
) -> pd.DataFrame:
    """Assert one prediction per posting and a correct holdout split, then join the labels."""
    reviews = pd.read_parquet(f"{data_dir}/posting_reviews.parquet").drop_duplicates()
    job_ids = set(
        pd.read_parquet(f"{data_dir}/raw_postings.parquet").job_id.dropna()
    ) - {""}
    recent_reviews = reviews[
        reviews.reviewed_at >= reviews.reviewed_at.max() - timedelta(days=28)
    ]
    assert sorted(predictions.job_id) == sorted(job_ids)
    assert set(predictions[predictions.held_out].job_id) == job_ids & set(
        recent_reviews.job_id
    )
    return predictions.merge(reviews.dropna(subset=label_col))


def parse_applicant_count(job) -> float:
    digits = re.search("[0-9]+", str(job.applicant_count).replace(",", ""))
    return int(digits[0]) if digits and int(digits[0]) < 2**31 else np.nan


def parse_annual_salary_eur(job) -> float:
    amounts = re.findall(r"€([0-9,.]+)(K?)/(yr|month|hr)", str(job.employment_type))
    per_year = {"yr": 1, "month": 12, "hr": 2_080}
    annualized = [
        float(number.replace(",", "")) * (1_000 if k else 1) * per_year[unit]
        for number, k, unit in amounts
    ]
    return np.mean(annualized) if annualized else np.nan


def assert_numeric_results_match(left, right, *columns: str) -> None:
    """Assert that two non-empty results are approximately equal in the last of `columns`, keyed by the others."""
    left, right = (
        {row[:-1]: row[-1] for row in collect_tuples(df.select(*columns))}
        for df in (left, right)
    )
    assert left and left == pytest.approx(right, abs=1e-6)


def test_rare_employer_affects_estimate_despite_high_cardinality(spark):
    postings = [(f"Common {i % 2_000}", "10") for i in range(8_000)] + [
        ("Rare", "900")
    ] * 3
    rows = [
        {"ingest_seq": n, "company": name, "applicant_count": count}
        for n, (name, count) in enumerate(postings)
    ]
    estimates = (
        to_pandas(regressions.estimate_applicants(create_df(spark, JOBS, rows)))
        .groupby("applicants")
        .estimate
    )
    assert estimates.median()[900] > 3 * estimates.median()[10]


def make_forty_token_dataset(spark, num_partitions: int = 2):
    """Build a labelled dataset. Rows with id >= 200 are not for training: they have an unseen token or no tokens."""
    return spark.range(0, 210, 1, num_partitions).selectExpr(
        "id",
        "if(id = 209, array(), array('word' || id % 3, 'employer' || if(id < 200, id % 37, id))) AS tokens",
        "double(id % 3) AS label",
        "1 AS weight",
    )


def test_forecast_beats_trailing_four_week_mean(spark, sample_dir):
    result = to_pandas(queries.posting_volume_forecast(spark, sample_dir))
    jobs = pd.read_parquet(f"{sample_dir}/stored_jobs.parquet")
    start = pd.Timestamp(result.date.min())
    history = jobs[jobs.posted_date < start]
    daily_mean = (
        history[
            history.posted_date >= start - timedelta(days=28)
        ].country.value_counts()
        / 28
    )
    assert len(result) == 14 * history.country.nunique()
    assert (
        result.actual.sum()
        == ((jobs.posted_date >= start) & jobs.country.isin(result.country)).sum()
    )
    baseline = result.country.map(daily_mean).fillna(0)
    assert (result.actual - result.forecast).abs().sum() <= 0.8 * (
        result.actual - baseline
    ).abs().sum()


def test_held_out_reviews_do_not_leak_into_training(spark, sample_dir):
    raw, reviews = read_tables(spark, sample_dir, "raw_postings", "posting_reviews")
    baseline = classifiers.classify_internships(raw, reviews)
    held_out_ids = [
        job_id
        for (job_id,) in collect_tuples(baseline.where("held_out").select("job_id"))
    ]
    flipped = reviews.withColumn(
        "real_internship",
        F.col("real_internship") != F.col("job_id").isin(held_out_ids),
    )
    assert_numeric_results_match(
        baseline,
        classifiers.classify_internships(raw, flipped),
        "job_id",
        "probability",
    )


def test_held_out_counts_do_not_leak_into_training(spark, messy_dir):
    jobs = read_table(spark, messy_dir, "stored_jobs")
    count = F.when(F.dayofmonth("posted_date") % 5 == 0, "9999").otherwise(
        F.col("applicant_count")
    )
    baseline, perturbed = map(
        regressions.estimate_applicants,
        (jobs, jobs.withColumn("applicant_count", count)),
    )
    assert_numeric_results_match(baseline, perturbed, "ingest_seq", "estimate")


def test_forecast_ignores_test_period(spark, messy_dir):
    jobs = read_table(spark, messy_dir, "stored_jobs")
    perturbed = jobs.union(
        jobs.where(F.to_date("posted_date") > END_TIME.date() - timedelta(days=14))
    )
    assert_numeric_results_match(
        forecast.backtest_volume(jobs),
        forecast.backtest_volume(perturbed),
        "country",
        "date",
        "forecast",
    )


def test_closing_risk_ignores_records_after_cutoff(spark, sample_dir):
    raw = read_table(spark, sample_dir, "raw_postings")
    (max_fetched_at,) = raw.agg(F.max("fetched_at")).first()
    filtered = raw.where(
        f"fetched_at <= '{max_fetched_at - timedelta(days=14)}' OR fetched_at = '{max_fetched_at}'"
    )
    assert_numeric_results_match(
        closing.predict_closing_risk(raw),
        closing.predict_closing_risk(filtered),
        "job_id",
        "risk",
    )


@pytest.mark.parametrize("data", ["messy_dir", "empty_dir"])
@pytest.mark.parametrize(
    ("query", "sound"),
    [
        (queries.posting_volume_forecast, "forecast BETWEEN 0 AND 1e6"),
    ],
)
def test_every_row_has_valid_prediction(spark, request, data, query, sound):
    validity_flags = set(
        collect_tuples(query(spark, request.getfixturevalue(data)).selectExpr(sound))
    )
    assert validity_flags == ({(True,)} if data == "messy_dir" else set())


def test_classifiers_handle_empty_reviews(spark, messy_dir):
    raw, reviews = read_tables(spark, messy_dir, "raw_postings", "posting_reviews")
    families = classifiers.classify_role_families(raw, reviews.limit(0))
    assert collect_tuples(
        families.select("held_out", "predicted_family").distinct()
    ) == [(False, None)]
    assert (
        classifiers.classify_internships(raw, reviews.limit(0))
        .where("predicted IS NULL")
        .isEmpty()
    )
