"""A copy of the jobs table optimized for lookups by country, posting date and company.

Partitioning by country and week enables partition pruning on those two filters. Countries are hashed into buckets,
because partition paths would turn empty strings into null and the column's cardinality is unbounded. Within a file,
rows are sorted by country and company, and a Bloom filter on company lets readers skip non-matching row groups.
"""

import zlib
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postingmill.functions.times import timestamp_ntz_literal, week_start
from postingmill.schemas import JOBS, to_ddl
from postingmill.sources.folders import get_overwrite_writer

COUNTRY_BUCKETS = 8

_PARTITION_COLUMNS = ["country_bucket", "posted_week"]
_BLOOM_FILTER_OPTIONS = {
    "parquet.bloom.filter.enabled#company": True,
    "parquet.bloom.filter.adaptive.enabled": True,
}


class LookupTable:
    """A lookup-optimized copy of the jobs table, stored at ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def replace(self, jobs_df: DataFrame) -> None:
        """Overwrite the table. Range partitioning spreads a skewed country or company across many files."""
        bucket = F.crc32(F.coalesce("country", F.lit(""))) % COUNTRY_BUCKETS
        bucketed_df = jobs_df.withColumns(
            {"country_bucket": bucket, "posted_week": week_start("posted_date")}
        )
        sort_cols = [*_PARTITION_COLUMNS, "country", "company", "ingest_seq"]
        sorted_df = bucketed_df.repartitionByRange(*sort_cols).sortWithinPartitions(
            *sort_cols
        )
        get_overwrite_writer(sorted_df, self.path).save(
            format="parquet", partitionBy=_PARTITION_COLUMNS, **_BLOOM_FILTER_OPTIONS
        )

    def in_country(self, country: str) -> DataFrame:
        """Return the rows that match ``country`` exactly."""
        bucket = zlib.crc32(country.encode()) % COUNTRY_BUCKETS
        filtered_df = self._read().filter(
            (F.col("country_bucket") == bucket) & (F.col("country") == country)
        )
        return filtered_df.drop(*_PARTITION_COLUMNS)

    def posted_since(self, start_time: datetime) -> DataFrame:
        """Return the rows posted at or after ``start_time``."""
        since = timestamp_ntz_literal(start_time)
        filtered_df = self._read().filter(
            (F.col("posted_week") >= week_start(since))
            & (F.col("posted_date") >= since)
        )
        return filtered_df.drop(*_PARTITION_COLUMNS)

    def of_company(self, company: str) -> DataFrame:
        """Return the rows that match ``company`` exactly."""
        return (
            self._read().filter(F.col("company") == company).drop(*_PARTITION_COLUMNS)
        )

    def _read(self) -> DataFrame:
        return self.spark.read.schema(
            f"{to_ddl(JOBS)}, country_bucket int, posted_week date"
        ).parquet(self.path)
