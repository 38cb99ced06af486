"""Estimate numeric fields that are missing from most postings.

Rows posted on a day of the month that is divisible by 5 are ``held_out`` of training. The models are fitted on
ln(1 + value), so errors are relative. Every row gets an estimate, whether or not its actual value is known.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postingmill.functions import pay
from postingmill.functions.fields import applicants
from postingmill.functions.text import word_set
from postingmill.functions.times import SECONDS_PER_DAY, epoch_micros
from postingmill.models import learning

# Applicant counts grow fastest right after posting, so the buckets are narrower for more recent postings.
_RECENCY_QUANTILES = [
    0.15,
    0.3,
    0.45,
    0.6,
    0.7,
    0.78,
    0.85,
    0.89,
    0.92,
    0.945,
    0.965,
    0.98,
    0.99,
    0.996,
]


def estimate_applicants(
    jobs: DataFrame, max_iterations: int = learning.MAX_ITERATIONS
) -> DataFrame:
    """Estimate applicant counts from the title, company, remote and internship flags, and posting recency."""
    dated = jobs.withColumn(
        "posted_day", epoch_micros(F.col("posted_date")) / (SECONDS_PER_DAY * 1e6)
    )
    recency = learning.steps(
        "posted_day",
        sorted(set(dated.approxQuantile("posted_day", _RECENCY_QUANTILES, 0.001))),
    )
    tokens = learning.tokens(
        word_set("title"),
        learning.categories("company", "is_remote", "is_internship"),
        recency,
    )
    return _estimate(dated, "applicants", applicants(), tokens, max_iterations)


def estimate_salaries(
    jobs: DataFrame, max_iterations: int = learning.MAX_ITERATIONS
) -> DataFrame:
    """Estimate annual salary in euros from the title, country, company, and remote and internship flags."""
    text = F.col("employment_type")
    advertised = F.when(
        text.startswith("€") & pay.is_pay_range(text), pay.annualize_midpoint(text)
    )
    tokens = learning.tokens(
        word_set("title"),
        learning.categories("country", "company", "is_remote", "is_internship"),
    )
    return _estimate(jobs, "advertised", advertised, tokens, max_iterations)


def _estimate(
    jobs: DataFrame,
    target_name: str,
    target: Column,
    tokens: Column,
    max_iterations: int,
) -> DataFrame:
    held_out = F.coalesce(F.dayofmonth("posted_date") % 5 == 0, F.lit(False))
    dataset = jobs.select(
        "ingest_seq", held_out.alias("held_out"), target.alias(target_name), tokens
    )
    training = dataset.filter(F.isnotnull(target_name) & ~F.col("held_out"))
    examples = training.select(
        "tokens", F.log1p(target_name).alias("label"), F.lit(1).alias("weight")
    )
    estimate = F.expm1(F.greatest("prediction", F.lit(0.0)))
    scored = learning.predict_number(examples, dataset, max_iterations)
    return scored.select(
        "ingest_seq", "held_out", target_name, estimate.alias("estimate")
    )
