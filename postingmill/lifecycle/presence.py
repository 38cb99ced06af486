"""Posting lifetime metrics. Records without a job id are ignored, and duplicates do not affect lifetimes."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postingmill.functions.fields import is_internship
from postingmill.functions.times import days, max_subquery, week_start
from postingmill.postings import filter_valid_job_ids

# The pipeline runs weekly, so a posting seen within this many days is considered open.
OPEN_WITHIN_DAYS = 7


def first_and_last_seen_aggs() -> list[Column]:
    """Return the ``first_seen`` and ``last_seen`` aggregate expressions."""
    return [
        F.min("fetched_at").alias("first_seen"),
        F.max("fetched_at").alias("last_seen"),
    ]


def compute_lifetimes(raw: DataFrame) -> DataFrame:
    """Compute each posting's first and last fetch times, record and run counts, duration and open status."""
    count_aggs = [
        F.count("*").alias("records"),
        F.count_distinct("run_id").alias("runs"),
    ]
    return _with_duration(
        filter_valid_job_ids(raw)
        .groupBy("job_id")
        .agg(*first_and_last_seen_aggs(), *count_aggs),
        raw,
    )


def count_open_per_day(raw: DataFrame) -> DataFrame:
    """Count open postings per day. A posting is open from its first fetch date through its last, inclusive."""
    spans = filter_valid_job_ids(raw).groupBy("job_id").agg(*first_and_last_seen_aggs())
    events = spans.unpivot([], ["first_seen", "last_seen"], "event", "moment")
    daily = events.groupBy(F.to_date("moment").alias("date")).agg(
        F.count_if(F.col("event") == "first_seen").alias("opened"),
        F.count_if(F.col("event") == "last_seen").alias("last_seen"),
    )
    # Only one row per day remains, so a single-partition window is safe.
    window = Window.orderBy("date")
    date_spine = daily.withColumn(
        "until", F.coalesce(F.date_sub(F.lead("date").over(window), 1), "date")
    ).select(
        "opened",
        "last_seen",
        F.posexplode(F.sequence("date", "until")).alias("days_later", "date"),
    )
    is_gap_day = F.col("days_later") > 0
    counts = [
        F.when(is_gap_day, 0).otherwise(F.col(name)).alias(name)
        for name in ("opened", "last_seen")
    ]
    open_count = F.sum(F.col("opened") - F.col("last_seen")).over(window) + F.col(
        "last_seen"
    )
    return (
        date_spine.select("date", *counts)
        .withColumn("open_postings", open_count)
        .orderBy("date")
    )


def compute_cohort_retention(raw: DataFrame) -> DataFrame:
    """Compute weekly retention for cohorts of postings first seen in the same week."""
    records = filter_valid_job_ids(raw).withColumn("week", week_start("fetched_at"))

    def weeks_after_cohort(week: Column) -> Column:
        return (F.datediff(week, "cohort_week") / 7).cast("int")

    spans = records.groupBy("job_id").agg(
        F.min("week").alias("cohort_week"), F.max("week").alias("last_week")
    )
    duration_counts = spans.groupBy(
        "cohort_week", weeks_after_cohort(F.col("last_week")).alias("lasted")
    ).count()
    with_horizon = duration_counts.withColumn(
        "horizon", weeks_after_cohort(max_subquery(records, "week"))
    )
    retained_count = F.when(
        F.col("lasted") >= F.col("weeks_after"), F.col("count")
    ).otherwise(0)
    return (
        with_horizon.withColumn(
            "weeks_after", F.explode(F.sequence(F.lit(0), "horizon"))
        )
        .groupBy("cohort_week", "weeks_after")
        .agg(
            F.sum("count").alias("cohort_size"),
            F.sum(retained_count).alias("still_listed"),
        )
        .withColumn("share", F.col("still_listed") / F.col("cohort_size"))
    )


def compute_survival_curves(raw: DataFrame) -> DataFrame:
    """Compute Kaplan-Meier estimates of the share of internships and other jobs listed beyond ``days_listed``.

    Open postings are right-censored: they count as at risk for their observed duration, but never as closed.
    Averaging only closed postings would underestimate listing duration.
    """
    internship_flag = F.min_by(is_internship("job_title"), "ingest_seq").alias(
        "is_internship"
    )
    postings = _with_duration(
        filter_valid_job_ids(raw)
        .groupBy("job_id")
        .agg(*first_and_last_seen_aggs(), internship_flag),
        raw,
    )
    outcomes = postings.groupBy("is_internship", "days_listed").agg(
        F.count_if(~F.col("still_open")).alias("closed"),
        F.count_if("still_open").alias("still_open"),
    )
    # Each window partition has one row per duration in days, so its size is bounded by the date range.
    asc_window = Window.partitionBy("is_internship").orderBy("days_listed")
    desc_window = Window.partitionBy("is_internship").orderBy(F.desc("days_listed"))
    at_risk = outcomes.withColumn(
        "at_risk", F.sum(F.col("closed") + F.col("still_open")).over(desc_window)
    )
    return at_risk.withColumn(
        "surviving", F.product(1 - F.col("closed") / F.col("at_risk")).over(asc_window)
    )


def _with_duration(spans: DataFrame, raw: DataFrame) -> DataFrame:
    return spans.withColumns(
        {
            "days_listed": F.datediff("last_seen", "first_seen") + 1,
            "still_open": F.col("last_seen")
            >= max_subquery(raw, "fetched_at") - days(OPEN_WITHIN_DAYS),
        }
    )
