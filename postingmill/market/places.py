"""Resolve single-part locations, which the cleaning step stores as both city and country."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postingmill.functions.text import is_filled
from postingmill.market.counts import job_count


def resolve_bare_locations(jobs: DataFrame) -> DataFrame:
    """Classify each single-part ``place`` as a country or a city, and resolve its country.

    Non-remote postings with a distinct city and country serve as reference data. A city, including the form
    "Greater X Area", resolves to its most frequent country, with ties broken by ascending country name.
    """
    jobs_with_location = jobs.filter(is_filled("city") & is_filled("country"))
    bare_locations = (
        jobs_with_location.filter("city = country")
        .groupBy(F.col("city").alias("place"))
        .agg(job_count())
    )
    reference_counts = (
        jobs_with_location.filter("city != country AND NOT is_remote")
        .groupBy("city", "country")
        .count()
    )
    country_lookup = reference_counts.groupBy(F.col("country").alias("place")).agg(
        F.sum("count").alias("seen_as_country")
    )
    city_lookup = reference_counts.groupBy("city").agg(
        F.min_by("country", F.struct(-F.col("count"), "country")).alias("lies_in")
    )

    is_country = F.isnotnull("seen_as_country")
    return (
        bare_locations.join(country_lookup, "place", "left")
        .withColumn(
            "city", F.regexp_replace("place", r"(?s)^Greater (.+) Area\z", "$1")
        )
        .join(city_lookup, "city", "left")
        .select(
            "place",
            "job_count",
            F.when(is_country, "country")
            .when(F.isnotnull("lies_in"), "city")
            .otherwise("unknown")
            .alias("kind"),
            F.when(is_country, F.col("place"))
            .otherwise(F.col("lies_in"))
            .alias("resolved_country"),
        )
    )
