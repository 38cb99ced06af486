"""Job market queries over the tables in a data directory."""

from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postingmill.functions import fields
from postingmill.market import (
    adhoc,
    counts,
    estimates,
    listings,
    places,
    salaries,
    trends,
)
from postingmill.postings import get_first_records
from postingmill.sources.lookup_table import LookupTable
from postingmill.sources.tables import read_table, overwrite_table
from postingmill.workspace import new_temp_path

EMPLOYMENT_TYPES_SQL = """
    SELECT employment_type, count(*) AS job_count, count(DISTINCT company) AS companies,
           max(posted_date) AS newest
    FROM jobs
    WHERE country = :country
    GROUP BY employment_type
"""


def _read_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "stored_jobs")


def _union_with_labels(label_col: str, dfs_by_label: dict[str, DataFrame]) -> DataFrame:
    labeled_dfs = (
        df.select(F.lit(label).alias(label_col), "*")
        for label, df in dfs_by_label.items()
    )
    return reduce(DataFrame.unionByName, labeled_dfs)


def jobs_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all countries by posting count."""
    return counts.count_by_country(_read_jobs(spark, data_dir))


def jobs_per_company(
    spark: SparkSession, data_dir: str, *, limit: int = counts.TOP_COMPANIES
) -> DataFrame:
    """Return the top companies by posting count."""
    return counts.count_by_company(_read_jobs(spark, data_dir), limit)


def remote_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and percentage of remote postings."""
    return counts.remote_ratio(_read_jobs(spark, data_dir))


def top_cities(
    spark: SparkSession, data_dir: str, *, limit: int = counts.TOP_CITIES
) -> DataFrame:
    """Return the top cities by posting count across all countries."""
    return counts.count_by_city(_read_jobs(spark, data_dir), limit=limit)


def top_cities_in_country(
    spark: SparkSession,
    data_dir: str,
    *,
    country: str = "Germany",
    limit: int = counts.TOP_CITIES,
) -> DataFrame:
    """Return the top cities by posting count in one country."""
    return counts.count_by_city(_read_jobs(spark, data_dir), country, limit)


def summary_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return summary statistics for the jobs table as a single row."""
    return counts.summary_stats(_read_jobs(spark, data_dir))


def country_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count postings, internships and remote jobs per country."""
    return counts.country_breakdown(_read_jobs(spark, data_dir))


def top_companies_locations(
    spark: SparkSession, data_dir: str, *, limit: int = counts.TOP_COMPANIES
) -> DataFrame:
    """Return the top companies by posting count, with all the cities they hire in."""
    return counts.top_companies_with_locations(
        _read_jobs(spark, data_dir), limit
    ).orderBy(*counts.rank_order("company"))


def top_companies_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each country's top ten companies and their share of its postings."""
    return counts.top_companies_per_country(_read_jobs(spark, data_dir))


def market_cube(spark: SparkSession, data_dir: str, *, output: str = "") -> DataFrame:
    """Write a cube of posting and distinct company counts over country, week, internship and remote."""
    output_dir = output or new_temp_path(spark, "cube")
    return overwrite_table(
        counts.market_cube(_read_jobs(spark, data_dir)), f"{output_dir}/market_cube"
    )


def applicant_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each applicant count string with its parsed count and its leading number."""
    return _read_jobs(spark, data_dir).select(
        "ingest_seq",
        "job_id",
        "applicant_count",
        fields.applicants().alias("applicants"),
        fields.parse_leading_number().alias("raw_number"),
    )


def internship_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all internships, newest first."""
    return listings.internships(_read_jobs(spark, data_dir))


def newest_opportunities(
    spark: SparkSession, data_dir: str, *, limit: int = listings.NEWEST_LISTING_LIMIT
) -> DataFrame:
    """Return the newest postings."""
    return listings.newest(_read_jobs(spark, data_dir), limit)


def low_competition_jobs(
    spark: SparkSession,
    data_dir: str,
    *,
    max_applicants: int = fields.LOW_COMPETITION_LIMIT,
) -> DataFrame:
    """Return the 15 postings with the fewest applicants."""
    return listings.low_competition(_read_jobs(spark, data_dir), max_applicants)


def text_mode_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the newest and low-competition postings, comparing applicant counts as strings to match legacy reports."""
    jobs = _read_jobs(spark, data_dir)
    rankings = {
        "recent": listings.newest(jobs, as_text=True),
        "low_competition": listings.low_competition(jobs, as_text=True),
    }
    return _union_with_labels("listing", rankings)


def hidden_gems_per_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 15 internships with the fewest applicants in each city."""
    return listings.low_competition_internships_per_city(_read_jobs(spark, data_dir))


def posting_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count postings per calendar day."""
    return trends.posting_trends(_read_jobs(spark, data_dir))


def country_trend_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily postings per country, flagging days that exceed twice the baseline of the preceding four weeks."""
    return trends.country_spikes(_read_jobs(spark, data_dir))


def posting_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of posting times across the week, to help schedule the weekly run."""
    return trends.hour_profile(_read_jobs(spark, data_dir))


def split_job_insights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each posting's work mode, contract type and pay text into separate columns."""
    return salaries.split_insights(
        get_first_records(read_table(spark, data_dir, "raw_postings"), "job_insights")
    )


def salary_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize advertised pay to annual amounts."""
    return salaries.salary_ranges(_read_jobs(spark, data_dir))


def salary_benchmarks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quartiles of advertised annual pay per country, separately for internships and other jobs."""
    return salaries.salary_benchmarks(_read_jobs(spark, data_dir))


def resolve_bare_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the country of single-part locations from other postings, where possible."""
    return places.resolve_bare_locations(_read_jobs(spark, data_dir))


def adhoc_sql(
    spark: SparkSession, data_dir: str, *, country: str = "Germany"
) -> DataFrame:
    """Summarize one country's employment types using parameterized SQL over the ``jobs`` table."""
    return adhoc.run_sql(
        _read_jobs(spark, data_dir), EMPLOYMENT_TYPES_SQL, {"country": country}
    )


def lookup_layout(
    spark: SparkSession, data_dir: str, *, output: str = "", country: str = "Austria"
) -> DataFrame:
    """Write a lookup-optimized copy of the jobs table and query it for a country, the last 7 days and the top company."""
    jobs = _read_jobs(spark, data_dir)
    table = LookupTable(
        spark, f"{output or new_temp_path(spark, 'lookup')}/jobs_lookup"
    )
    table.replace(jobs)

    results = {"country": table.in_country(country)}
    (max_posted_date,) = jobs.select(F.max("posted_date")).first()
    if max_posted_date is not None:
        results["date"] = table.posted_since(max_posted_date - timedelta(days=7))
    top_company = counts.count_by_company(
        jobs.filter(F.isnotnull("company")), limit=1
    ).first()
    if top_company is not None:
        results["company"] = table.of_company(top_company.company)
    return _union_with_labels("lookup", results).select(
        "lookup", "ingest_seq", "job_id", "title", "company", "country", "posted_date"
    )


def approx_market_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct postings and companies per week and over the full history."""
    return estimates.weekly_and_total_counts(
        read_table(spark, data_dir, "raw_postings")
    )


def approx_rolling_reach(
    spark: SparkSession, data_dir: str, *, output: str = ""
) -> DataFrame:
    """Write daily summaries and use them to estimate distinct postings and companies over a rolling 30-day window."""
    summaries = estimates.daily_summaries(read_table(spark, data_dir, "raw_postings"))
    output_dir = output or new_temp_path(spark, "reach")
    return estimates.rolling_reach(
        overwrite_table(summaries, f"{output_dir}/daily_summaries")
    )


def approx_applicant_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate applicant count quantiles per country, separately for internships and other jobs."""
    return estimates.applicant_quantiles(_read_jobs(spark, data_dir))


def approx_top_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which companies account for at least 0.5% of fetched records."""
    return estimates.find_heavy_hitter_companies(
        read_table(spark, data_dir, "raw_postings")
    )
