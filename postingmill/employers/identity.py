"""Employer entity resolution and parent company rollups."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postingmill.functions.text import composed, is_filled, words
from postingmill.market.counts import job_count
from postingmill.operators.chains import find_roots
from postingmill.operators.components import connected_components
from postingmill.operators.picking import last_per_key
from postingmill.operators.skew import with_group_aggregates
from postingmill.workspace import materialize

# Legal suffix tokens in company names. "b" and "v" come from tokenizing "B.V."
LEGAL_FORM_WORDS = ("gmbh", "ag", "se", "co", "kg", "ltd", "inc", "b", "v")


def _count_postings_by_company(jobs: DataFrame) -> DataFrame:
    return jobs.filter(F.isnotnull("company")).groupBy("company").agg(job_count())


def _strip_legal_form(name_words: Column) -> Column:
    """Strip trailing legal suffixes and join the remaining words. The first word is always kept."""
    ends = F.transform(
        name_words,
        lambda word, index: F.when(word.isin(*LEGAL_FORM_WORDS), 1).otherwise(
            index + 1
        ),
    )
    return F.array_join(F.slice(name_words, 1, F.array_max(ends)), " ")


def merge_name_variants(jobs: DataFrame) -> DataFrame:
    """Merge company names that differ only in case, punctuation, Unicode normalization or legal suffix.

    ``canonical_name`` is the most frequent variant, with ties broken lexicographically.
    Names that contain no words are excluded.
    """
    variants = _count_postings_by_company(jobs).withColumn(
        "words", words(composed("company"))
    )
    keyed = materialize(
        variants.select(
            "company", "job_count", _strip_legal_form(F.col("words")).alias("name_key")
        )
    )
    merged = with_group_aggregates(
        keyed,
        ["name_key"],
        canonical_name=F.min_by("company", F.struct(-F.col("job_count"), "company")),
        merged_count=F.sum("job_count"),
    )
    return merged.select(
        "company", "name_key", "canonical_name", "job_count", "merged_count"
    )


def cluster_companies_by_website(jobs: DataFrame, profiles: DataFrame) -> DataFrame:
    """Cluster companies transitively by shared website, labeling each cluster with the name that sorts first."""
    valid_profiles = profiles.filter(F.isnotnull("company"))
    sites = valid_profiles.filter(is_filled("website")).select(
        "company", F.lower("website").alias("site"), "profile_seq"
    )
    # Linking each name to its site's minimum name gives the same connected components as linking all pairs.
    edges = with_group_aggregates(sites, ["site"], hub=F.min("company")).filter(
        "company != hub"
    )
    components = connected_components(edges.select("company", "hub").distinct()).toDF(
        "company", "component"
    )

    postings = jobs.filter(F.isnotnull("company")).select(
        "company", F.lit(1).alias("jobs")
    )
    counts = (
        postings.union(valid_profiles.select("company", F.lit(0)))
        .groupBy("company")
        .agg(F.sum("jobs").alias("jobs"))
    )
    labeled = counts.join(components, "company", "left").withColumn(
        "component", F.coalesce("component", "company")
    )
    clusters = with_group_aggregates(
        materialize(labeled),
        ["component"],
        employer=F.min("company"),
        name_count=F.count("*"),
        employer_job_count=F.sum("jobs"),
    )
    return clusters.select("company", "employer", "name_count", "employer_job_count")


def roll_up_to_parent_company(jobs: DataFrame, profiles: DataFrame) -> DataFrame:
    """Roll up posting counts to the ultimate parent company, using each company's latest profile.

    In an ownership cycle, the name that sorts first is treated as the root.
    """
    order_cols = ["fetched_at", "profile_seq"]
    valid_profiles = profiles.filter(F.isnotnull("company")).select(
        "company", "parent_company", *order_cols
    )
    subsidiaries = last_per_key(valid_profiles, ["company"], order_cols).filter(
        is_filled("parent_company")
    )
    roots = find_roots(
        subsidiaries.select("company", "parent_company")
    ).withColumnRenamed("node", "company")
    counts = _count_postings_by_company(jobs).join(roots, "company", "left")
    counts = counts.select(
        "company",
        F.coalesce("top", "company").alias("top_owner"),
        F.coalesce("hops", F.lit(0)).cast("int").alias("hops"),
        "job_count",
    )
    groups = with_group_aggregates(
        materialize(counts), ["top_owner"], group_job_count=F.sum("job_count")
    )
    return groups.select(*counts.columns, "group_job_count")
