"""Detect vacancies reposted under a new job id, which deduplication by id misses."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postingmill.functions.text import is_filled, squashed, word_set
from postingmill.operators import ordered
from postingmill.operators.families import cluster_similar_sets
from postingmill.operators.skew import with_group_aggregates
from postingmill.postings import FETCH_ORDER, get_first_records, filter_valid_job_ids
from postingmill.workspace import materialize

TITLE_SIMILARITY_THRESHOLD = Fraction(4, 5)

_VACANCY_FIELDS = ["company", "job_title", "location"]


def vacancy() -> Column:
    """Build the ``vacancy`` key from company, title and location, normalizing case and whitespace.

    The key is only valid if all three fields are non-empty.
    """
    return F.array(*map(squashed, _VACANCY_FIELDS)).alias("vacancy")


def find_exact_reposts(raw: DataFrame) -> DataFrame:
    """Return postings with the same :func:`vacancy` key as an earlier posting."""
    postings = get_first_records(
        filter_valid_job_ids(raw), "fetched_at", *_VACANCY_FIELDS
    )
    postings = materialize(postings.select("job_id", *FETCH_ORDER, vacancy()))
    ranked = ordered.with_window_measures(
        postings.filter(F.forall("vacancy", is_filled)),
        ["vacancy"],
        FETCH_ORDER,
        earlier=ordered.count_before(),
        original_job_id=ordered.first_before(F.col("job_id")),
        previous_at=ordered.last_before(F.col("fetched_at")),
    )
    return ranked.filter("earlier > 0").select(
        "job_id",
        "original_job_id",
        F.col("earlier").cast("int").alias("repost_number"),
        F.datediff("fetched_at", "previous_at").alias("days_since_previous"),
    )


def cluster_reposts(
    jobs: DataFrame, threshold: Fraction = TITLE_SIMILARITY_THRESHOLD
) -> DataFrame:
    """Cluster postings transitively by title similarity within each company and city, excluding singletons.

    ``family_seq`` is the cluster's lowest ``ingest_seq`` and identifies a representative row for display.
    """
    candidates = jobs.dropna(subset=["company", "city", "title"]).select(
        F.col("ingest_seq").alias("id"),
        "job_id",
        F.struct("company", "city").alias("block"),
        word_set("title").alias("words"),
    )
    labeled = materialize(
        cluster_similar_sets(candidates, threshold).select("id", "job_id", "family")
    )
    clusters = with_group_aggregates(
        labeled, ["family"], family_seq=F.min("id"), family_size=F.count("*")
    )
    return clusters.filter("family_size > 1").select(
        F.col("id").alias("ingest_seq"), "job_id", "family_seq", "family_size"
    )
