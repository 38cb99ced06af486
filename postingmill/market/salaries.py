"""Salary and other attributes parsed from each posting's job insights."""

from collections.abc import Callable
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postingmill.functions import pay
from postingmill.operators.quantiles import exact_quantiles

WORK_MODES = ("on-site", "hybrid", "remote")
CONTRACT_TYPES = ("full-time", "part-time", "contract", "temporary", "internship")

_INSIGHT_KINDS: dict[str, Callable[[Column], Column]] = {
    "work_mode": lambda insight: F.lower(insight).isin(*WORK_MODES),
    "contract_type": lambda insight: F.lower(insight).isin(*CONTRACT_TYPES),
    "pay_text": pay.starts_like_pay,
}


def split_insights(records: DataFrame) -> DataFrame:
    """Extract each record's first work mode, contract type and pay text verbatim, and count unclassified insights."""
    classified = records.withColumns(
        {
            kind: F.filter("job_insights", predicate)
            for kind, predicate in _INSIGHT_KINDS.items()
        }
    )
    other_count = F.array_size(F.array_compact("job_insights")) - sum(
        map(F.array_size, _INSIGHT_KINDS)
    )
    return classified.select(
        "ingest_seq",
        "job_id",
        *(F.get(kind, 0).alias(kind) for kind in _INSIGHT_KINDS),
        F.coalesce(other_count, F.lit(0)).alias("other_count"),
    )


def salary_ranges(jobs: DataFrame) -> DataFrame:
    """Return annualized pay ranges, in the original currency, for postings whose ``employment_type`` holds pay text."""
    pay_text = F.col("employment_type")
    annual_bounds = pay.annualize_range(pay_text)
    return jobs.filter(pay.is_pay_range(pay_text)).select(
        "ingest_seq",
        "job_id",
        pay.currency(pay_text).alias("currency"),
        pay.period(pay_text).alias("period"),
        F.least(*annual_bounds).alias("yearly_min"),
        F.greatest(*annual_bounds).alias("yearly_max"),
    )


def salary_benchmarks(jobs: DataFrame) -> DataFrame:
    """Compute exact quartiles of annual pay per country and currency, separately for internships and other jobs."""
    pay_text = F.col("employment_type")
    jobs_with_pay = jobs.filter(pay.is_pay_range(pay_text)).withColumns(
        {"currency": pay.currency(pay_text), "pay": pay.annualize_midpoint(pay_text)}
    )
    quartiles = {"p25": Fraction(1, 4), "median": Fraction(1, 2), "p75": Fraction(3, 4)}
    benchmarks = exact_quantiles(
        jobs_with_pay, ["country", "currency", "is_internship"], "pay", **quartiles
    )
    return benchmarks.withColumnRenamed("size", "job_count")
