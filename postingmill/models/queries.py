"""Model queries over a data directory. Each trains on demand and returns the columns needed for evaluation."""

from pyspark.sql import DataFrame, SparkSession

from postingmill.models import classifiers, closing, forecast, regressions
from postingmill.sources.tables import read_table, read_tables


def posting_volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest daily postings per country over the last two weeks, returning forecast and actual counts."""
    return forecast.backtest_volume(read_table(spark, data_dir, "stored_jobs"))
