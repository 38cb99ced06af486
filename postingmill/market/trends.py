"""Posting time series. Windows run over daily counts, so their size depends on the date range, not the row count."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postingmill.market.counts import internships

BASELINE_DAYS = 28
MIN_SPIKE_POSTS = 5
SPIKE_FACTOR = 2


def daily_posts(jobs: DataFrame, *keys: str) -> DataFrame:
    """Count ``posts`` by ``date`` and keys, unordered. Rows with a null date or key are dropped."""
    valid_jobs = jobs.dropna(subset=["posted_date", *keys])
    return valid_jobs.groupBy(*keys, F.to_date("posted_date").alias("date")).agg(
        F.count("*").alias("posts")
    )


def posting_trends(jobs: DataFrame) -> DataFrame:
    """Count postings per calendar day, in ascending date order. Days without postings are omitted."""
    return daily_posts(jobs).orderBy("date")


def country_spikes(jobs: DataFrame) -> DataFrame:
    """Return gap-filled daily counts per country, with a rolling 7-day sum and a flag for spikes above the baseline."""
    country_window = Window.partitionBy("country").orderBy("date")
    fill_end_date = F.coalesce(
        F.date_sub(F.lead("date").over(country_window), 1), "date"
    )
    gap_filled = (
        daily_posts(jobs, "country")
        .withColumn("until", fill_end_date)
        .select(
            "country",
            "posts",
            F.posexplode(F.sequence("date", "until")).alias("days_later", "date"),
        )
        .withColumn(
            "posts", F.when(F.col("days_later") == 0, F.col("posts")).otherwise(0)
        )
    )
    baseline_window = country_window.rowsBetween(-BASELINE_DAYS, -1)
    baseline = F.when(
        F.count("*").over(baseline_window) == BASELINE_DAYS,
        F.avg("posts").over(baseline_window),
    )
    is_spike = (F.col("posts") >= MIN_SPIKE_POSTS) & (
        F.col("posts") > SPIKE_FACTOR * F.col("baseline")
    )
    return gap_filled.select(
        "country",
        "date",
        "posts",
        F.sum("posts").over(country_window.rowsBetween(-6, 0)).alias("posts_7d"),
        baseline.alias("baseline"),
    ).withColumn("is_spike", F.coalesce(is_spike, F.lit(False)))


def hour_profile(jobs: DataFrame) -> DataFrame:
    """Count postings for each of the 168 hours of the week, from Monday (1) hour 0 to Sunday (7) hour 23."""
    slot = (F.weekday("posted_date") * 24 + F.hour("posted_date")).alias("slot")
    counts = (
        jobs.filter(F.isnotnull("posted_date"))
        .groupBy(slot)
        .agg(F.count("*").alias("posts"), internships())
    )
    all_slots = jobs.sparkSession.range(7 * 24, numPartitions=1).select(
        F.col("id").cast("int").alias("slot")
    )
    return (
        all_slots.join(counts, "slot", "left")
        .fillna(0)
        .select(
            (F.floor(F.col("slot") / 24) + 1).cast("int").alias("weekday"),
            (F.col("slot") % 24).alias("hour"),
            "posts",
            "internships",
            F.try_divide("posts", counts.agg(F.sum("posts")).scalar()).alias("share"),
        )
        .orderBy("weekday", "hour")
    )
