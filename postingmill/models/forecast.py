"""Forecast daily postings per country as a level multiplied by day-of-week seasonality."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postingmill.functions.times import max_subquery
from postingmill.market.trends import daily_posts
from postingmill.workspace import materialize

TEST_DAYS = 14

# Weight of each week relative to the following week when smoothing a country's level.
_WEEKLY_DECAY = 0.6


def backtest_volume(jobs: DataFrame, test_days: int = TEST_DAYS) -> DataFrame:
    """Forecast the last ``test_days`` days from the preceding history, alongside the ``actual`` counts.

    A country's level is its exponentially smoothed weekly count. Day-of-week seasonality is pooled across
    countries, since small ones have too few postings to estimate their own.
    """
    daily_counts = materialize(daily_posts(jobs, "country"))
    first_test_day = F.date_sub(max_subquery(daily_counts, "date"), test_days - 1)
    history = daily_counts.withColumn(
        "days_back", F.datediff(first_test_day, "date")
    ).filter("days_back > 0")
    history = history.withColumn("weeks_back", F.floor((F.col("days_back") - 1) / 7))

    weekday_counts = [
        F.sum(F.when(F.weekday("date") == day, F.col("posts")).otherwise(0)) + 1
        for day in range(7)
    ]
    seasonality = history.agg(
        F.array(*(posts / (F.sum("posts") + 7) for posts in weekday_counts))
    ).scalar()
    total_weight = (
        1 - F.pow(F.lit(_WEEKLY_DECAY), max_subquery(history, "weeks_back") + 1)
    ) / (1 - _WEEKLY_DECAY)
    weighted_posts = F.sum(F.col("posts") * F.pow(F.lit(_WEEKLY_DECAY), "weeks_back"))
    return (
        history.groupBy("country")
        .agg(weighted_posts.alias("weighted_posts"))
        .withColumn("day", F.explode(F.sequence(F.lit(0), F.lit(test_days - 1))))
        .withColumn("date", F.date_add(first_test_day, F.col("day")))
        .join(daily_counts, ["country", "date"], "left")
        .select(
            "country",
            "date",
            F.coalesce("posts", F.lit(0)).alias("actual"),
            (
                F.col("weighted_posts")
                / total_weight
                * F.get(seasonality, F.weekday("date"))
            ).alias("forecast"),
        )
    )
