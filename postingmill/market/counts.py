"""Counts and rankings over the jobs table.

Values are grouped by exact match, and nulls form their own group. Rankings sort by ``job_count`` descending, then
by name in descending byte order with nulls last. ``by`` lists grouping columns; results are computed per group.
"""

from collections.abc import Sequence
from itertools import product, starmap

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postingmill.functions import fields
from postingmill.functions.times import week_start
from postingmill.operators.picking import top_rows

TOP_COMPANIES = 10
TOP_CITIES = 15


def job_count() -> Column:
    """Return a row count aggregate aliased as ``job_count``."""
    return F.count("*").alias("job_count")


def internships() -> Column:
    """Return an internship count aggregate aliased as ``internships``."""
    return F.count_if("is_internship").alias("internships")


def rank_order(*group_cols: str) -> list[Column]:
    """Return the sort order for a ranking: ``job_count`` descending, with ``group_cols`` as tiebreakers."""
    return [F.desc("job_count"), *map(F.desc_nulls_last, group_cols)]


def _rank_by_count(
    jobs: DataFrame, group_cols: Sequence[str], limit: int | None
) -> DataFrame:
    ranked = (
        jobs.groupBy(*group_cols).agg(job_count()).orderBy(*rank_order(*group_cols))
    )
    return ranked if limit is None else ranked.limit(limit)


def count_by_country(jobs: DataFrame) -> DataFrame:
    """Rank all countries by posting count."""
    return _rank_by_count(jobs, ["country"], None)


def count_by_company(jobs: DataFrame, limit: int | None = TOP_COMPANIES) -> DataFrame:
    """Return the top companies by posting count, or all companies if ``limit`` is None."""
    return _rank_by_count(jobs, ["company"], limit)


def count_by_city(
    jobs: DataFrame, country: str | None = None, limit: int | None = TOP_CITIES
) -> DataFrame:
    """Return the top cities in ``country`` by posting count, or the top (city, country) pairs if it is omitted."""
    if country:
        return _rank_by_count(jobs.filter(F.col("country") == country), ["city"], limit)
    return _rank_by_count(jobs, ["city", "country"], limit)


def remote_ratio(jobs: DataFrame) -> DataFrame:
    """Compare remote and on-site (including hybrid) posting counts. For empty input, only ``total`` is non-null."""
    remote_count = F.sum(F.col("is_remote").cast("long"))
    return jobs.agg(
        remote_count.alias("remote_count"),
        (F.count("*") - remote_count).alias("onsite_count"),
        F.count("*").alias("total"),
        F.round(F.try_divide(remote_count * 100, F.count("*")), 1).alias(
            "remote_percentage"
        ),
    )


def summary_stats(
    jobs: DataFrame, by: Sequence[str] = (), also: Sequence[Column] = ()
) -> DataFrame:
    """Compute summary statistics, plus any extra aggregates in ``also``, in a single pass.

    ``avg_applicants`` parses "over 100 applicants" as 100. ``avg_applicants_raw`` parses it as 0, matching legacy
    reports from a loosely typed database. Both are rounded half-even to one decimal and are 0 if there are no values.
    """

    def rounded_avg(value: Column) -> Column:
        return F.coalesce(F.bround(F.avg(value), 1), F.lit(0.0))

    return jobs.groupBy(*by).agg(
        F.count("*").alias("total_jobs"),
        F.count_if("is_internship").alias("internship_count"),
        F.count_if("is_remote").alias("remote_count"),
        F.count_distinct("company").alias("unique_companies"),
        F.count_distinct("country").alias("unique_countries"),
        rounded_avg(fields.applicants()).alias("avg_applicants"),
        rounded_avg(fields.parse_leading_number()).alias("avg_applicants_raw"),
        *also,
    )


def country_totals(jobs: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count postings, internships and remote jobs per country. The result is unsorted."""
    return jobs.groupBy(*by, "country").agg(
        job_count(), internships(), _count_remote_jobs()
    )


def company_city_totals(jobs: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count postings, internships and remote jobs per company and city. ``first_seq`` is the minimum ``ingest_seq``."""
    aggregates = (
        job_count(),
        internships(),
        _count_remote_jobs(),
        F.min("ingest_seq").alias("first_seq"),
    )
    return jobs.groupBy(*by, "company", "city").agg(*aggregates)


def _count_remote_jobs() -> Column:
    return F.count_if("is_remote").alias("remote_jobs")


def country_breakdown(jobs: DataFrame) -> DataFrame:
    """Count postings, internships and remote jobs per country, ranked by posting count."""
    return country_totals(jobs).orderBy(*rank_order("country"))


def top_companies_with_locations(
    jobs: DataFrame,
    limit: int = TOP_COMPANIES,
    by: Sequence[str] = (),
    max_chars: int | None = None,
) -> DataFrame:
    """Return the top companies, unsorted, with ``locations`` listing their cities in first-seen order."""
    unit_counts = jobs.withColumns(
        {"job_count": F.lit(1), "first_seq": F.col("ingest_seq")}
    )
    return top_companies_from_totals(unit_counts, limit, by, max_chars)


def top_companies_from_totals(
    city_totals: DataFrame,
    limit: int,
    by: Sequence[str] = (),
    max_chars: int | None = None,
) -> DataFrame:
    """Compute :func:`top_companies_with_locations` from :func:`company_city_totals` or finer-grained totals.

    Cities are collected for the top companies only. ``locations`` is truncated to ``max_chars`` characters.
    """
    # Wrap the company in a struct to make the join key null-safe.
    join_keys = [*by, "employer"]
    city_totals = city_totals.withColumn("employer", F.struct("company"))
    company_totals = city_totals.groupBy(*by, "company").agg(
        F.sum("job_count").alias("job_count")
    )
    top_companies = top_rows(
        company_totals, rank_order("company"), limit, by
    ).withColumn("employer", F.struct("company"))

    cities = (
        city_totals.filter(F.isnotnull("city"))
        .groupBy(*join_keys, "city")
        .agg(F.min("first_seq").alias("first_seq"))
    )
    cities = cities.join(top_companies, join_keys, "left_semi")
    locations = F.array_join(
        F.sort_array(F.collect_list(F.struct("first_seq", "city")))["city"], ","
    )
    if max_chars is not None:
        # Each additional city adds at least a comma, so only the first max_chars + 1 can affect the truncated string.
        cities = top_rows(cities, ["first_seq"], max_chars + 1, join_keys)
        locations = F.substring(locations, 1, max_chars)
    company_locations = cities.groupBy(*join_keys).agg(locations.alias("locations"))
    return top_companies.join(company_locations, join_keys, "left").select(
        *by, "company", "job_count", "locations"
    )


def top_companies_per_country(jobs: DataFrame, limit: int = TOP_COMPANIES) -> DataFrame:
    """Return each country's top companies and their ``share`` of its postings, ignoring rows with a null company."""
    jobs_with_company = jobs.filter(F.isnotnull("company"))
    company_counts = jobs_with_company.groupBy("country", "company").agg(
        job_count(), internships()
    )
    totals = jobs_with_company.groupBy(F.col("country").alias("totalled")).agg(
        F.count("*").alias("total")
    )
    return (
        top_rows(company_counts, rank_order("company"), limit, by=["country"])
        .join(totals, F.col("country").eqNullSafe(F.col("totalled")))
        .withColumn("share", F.col("job_count") / F.col("total"))
        .select("country", "position", "company", "job_count", "internships", "share")
    )


def market_cube(jobs: DataFrame) -> DataFrame:
    """Build a cube of posting and distinct company counts over country, week, internship and remote.

    ``level`` is a bitmask of the rolled-up dimensions (8, 4, 2 and 1 respectively), which distinguishes subtotals
    from null values. To limit row expansion before the distinct counts, the grouping sets vary only country and
    week; the nine combinations of the two flags are computed as separate columns.
    """
    flags = ["is_internship", "is_remote"]
    # None marks a rolled-up flag and matches every row.
    flag_combos = {
        f"mix_{index}": combo
        for index, combo in enumerate(product((True, False, None), repeat=2))
    }

    def matches_flags(combo: tuple[bool | None, ...]) -> Column:
        internship_match, remote_match = (
            F.coalesce(F.col(flag) == value, F.lit(True))
            for flag, value in zip(flags, combo)
        )
        return internship_match & remote_match

    def build_cell(name: str, combo: tuple[bool | None, ...]) -> Column:
        return F.struct(
            (4 * F.col("grouping") + 2 * (combo[0] is None) + int(combo[1] is None))
            .cast("int")
            .alias("level"),
            *(
                F.lit(value).cast("boolean").alias(flag)
                for flag, value in zip(flags, combo)
            ),
            F.sum(name).alias("job_count"),
            F.count(F.when(F.col(name) > 0, F.col("company"))).alias("companies"),
        )

    grouping_sets = [
        ["company", *dimensions]
        for dimensions in (["country", "week"], ["country"], ["week"], [])
    ]
    return (
        jobs.withColumn("week", week_start("posted_date"))
        .groupingSets(grouping_sets, "company", "country", "week")
        .agg(
            F.grouping_id().alias("grouping"),
            *(
                F.count_if(matches_flags(combo)).alias(name)
                for name, combo in flag_combos.items()
            ),
        )
        .groupBy("grouping", "country", "week")
        .agg(F.array(*starmap(build_cell, flag_combos.items())).alias("cells"))
        .select("country", "week", F.inline("cells"))
        .filter("job_count > 0")
        .select("level", "country", "week", *flags, "job_count", "companies")
    )
