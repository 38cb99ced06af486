"""Single-pass approximate aggregates using mergeable sketches. Shuffle size is fixed per group and task."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postingmill.functions.fields import applicants
from postingmill.functions.text import is_filled, null_if_empty
from postingmill.functions.times import week_start
from postingmill.market.counts import job_count

# 2 ** 14 HyperLogLog registers: about 8 KB per sketch and a standard error of 0.8%.
_SKETCH_BITS = 14
_SKETCH_COLUMNS = {"postings": "job_id", "companies": "company"}

# A frequent-items sketch of this size has a count error below 0.05% of all records.
_MAX_TRACKED_COMPANIES = 6_000
_MERGE_GROUPS = 512


def summarize(raw_postings: DataFrame, period: Column) -> DataFrame:
    """Compute the exact ``records`` count and HLL sketches of distinct postings and companies per period."""
    sketches = [
        F.hll_sketch_agg(null_if_empty(field), _SKETCH_BITS).alias(name)
        for name, field in _SKETCH_COLUMNS.items()
    ]
    return raw_postings.groupBy(period).agg(F.count("*").alias("records"), *sketches)


def _merged_estimates() -> list[Column]:
    estimates = [
        F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
        for name in _SKETCH_COLUMNS
    ]
    return [F.coalesce(F.sum("records"), F.lit(0)).alias("records"), *estimates]


def weekly_and_total_counts(raw_postings: DataFrame) -> DataFrame:
    """Count records and estimate distinct postings and companies per week, plus a grand total with a null week."""
    summaries = summarize(raw_postings, week_start("fetched_at").alias("week"))
    weekly_counts = summaries.groupBy("week").agg(*_merged_estimates())
    grand_total = summaries.agg(*_merged_estimates())
    return weekly_counts.unionByName(grand_total, allowMissingColumns=True)


def daily_summaries(raw_postings: DataFrame) -> DataFrame:
    """Build one compact summary per fetch date, to be stored for :func:`rolling_reach`."""
    return summarize(raw_postings, F.to_date("fetched_at").alias("date"))


def rolling_reach(summaries: DataFrame, window_days: int = 30) -> DataFrame:
    """Count records and estimate distinct postings and companies over the trailing window for each summary date.

    A date may have multiple summaries, so late-arriving records can be summarized and appended separately.
    """
    window_ends = F.posexplode(F.sequence("date", F.date_add("date", window_days - 1)))
    return (
        summaries.select(
            "records", *_SKETCH_COLUMNS, window_ends.alias("days_later", "date")
        )
        .groupBy("date")
        .agg(*_merged_estimates(), F.min("days_later").alias("days_since_fetch"))
        .filter("days_since_fetch = 0")
        .drop("days_since_fetch")
    )


def applicant_quantiles(jobs: DataFrame) -> DataFrame:
    """Estimate applicant count quantiles by country and internship flag, with a rank error of at most 0.1%."""
    quantiles = {"p25": 0.25, "median": 0.5, "p90": 0.9}
    estimates = F.percentile_approx(
        "applicants", list(quantiles.values()), accuracy=1_000
    )
    return (
        jobs.withColumn("applicants", applicants())
        .filter(F.isnotnull("applicants"))
        .groupBy("country", "is_internship")
        .agg(
            job_count(),
            *(estimates[index].alias(name) for index, name in enumerate(quantiles)),
        )
    )


def find_heavy_hitter_companies(
    raw_postings: DataFrame, min_share: float = 0.005
) -> DataFrame:
    """Find companies with at least ``min_share`` of the records that have a company. May include some just below it."""
    if min_share < 0.001:
        raise ValueError("The sketch is too coarse for a share below 0.1%.")
    # Merge sketches in two stages so that no single task receives one from every input partition.
    sketches = (
        raw_postings.filter(is_filled("company"))
        .groupBy(F.spark_partition_id() % _MERGE_GROUPS)
        .agg(
            F.expr(f"approx_top_k_accumulate(company, {_MAX_TRACKED_COMPANIES})").alias(
                "sketch"
            ),
            F.count("*").alias("records"),
        )
    )
    merged = sketches.groupBy(F.lit("all")).agg(
        F.expr(f"approx_top_k_combine(sketch, {_MAX_TRACKED_COMPANIES})").alias(
            "sketch"
        ),
        F.sum("records").alias("total_records"),
    )
    frequent_items = F.inline(
        F.expr(f"approx_top_k_estimate(sketch, {_MAX_TRACKED_COMPANIES})")
    )
    return merged.select(
        frequent_items.alias("company", "records"), "total_records"
    ).filter(F.col("records") >= (min_share - 0.0005) * F.col("total_records"))
