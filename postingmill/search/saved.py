"""Evaluate saved searches in bulk. Phrases are case-insensitive literals; null and empty ones are ignored."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postingmill.functions.text import is_filled, null_if_empty
from postingmill.functions.times import (
    SECONDS_PER_DAY,
    max_subquery,
    parse_iso,
    seconds_between,
)
from postingmill.market.counts import internships, job_count
from postingmill.operators.phrases import join_on_substring
from postingmill.operators.picking import leading_rows_each
from postingmill.operators.skew import broadcast_or_lookup, lookup, tiled_join
from postingmill.postings import get_first_records, filter_valid_job_ids
from postingmill.search.selection import MAX_AGE_DAYS, MAX_RESULTS, ROLE_PHRASES
from postingmill.workspace import materialize

# Sentinel for searches with no location, prefixed to every lowercased location. Uppercase avoids collisions.
_ANY_LOCATION = "ANYWHERE"

_NEWEST_FIRST = ["age", "ingest_seq"]

_PHRASE_SELECTION_SCHEMA = pa.schema(
    {
        "step": pa.int32(),
        "phrase": pa.string(),
        "newly_covered": pa.int64(),
        "total_covered": pa.int64(),
    }
)


def _explode_phrases(searches: DataFrame) -> DataFrame:
    """Return one row per search and distinct lowercased ``phrase``."""
    phrase = F.explode(F.array_distinct(F.transform("phrases", F.lower)))
    return searches.withColumn("phrase", phrase).filter(is_filled("phrase"))


def get_latest_matches(raw: DataFrame, searches: DataFrame) -> DataFrame:
    """Return each search's latest postings matching any of its phrases, its location and max age, up to its limit.

    Many searches share a (phrase, place) key, so postings are ranked once per key and each search takes
    only the top rows of its keys' rankings. The cost scales with the result size rather than the number of
    matching (search, posting) pairs. Each ranking is capped by the largest limit and max age of the searches
    that use it, and titles are joined only to the final rows.
    """
    criteria = _explode_phrases(searches).select(
        "search_id",
        "phrase",
        F.coalesce(F.lower(null_if_empty("location")), F.lit(_ANY_LOCATION)).alias(
            "place"
        ),
        (
            F.coalesce("max_age_days", F.lit(MAX_AGE_DAYS)).cast("long")
            * SECONDS_PER_DAY
        ).alias("max_age"),
        F.coalesce("max_results", F.lit(MAX_RESULTS)).alias("limit"),
    )
    criteria = materialize(criteria.filter("limit >= 1"))
    join_keys = ["phrase", "place"]
    key_limits = criteria.groupBy(*join_keys).agg(
        F.max("max_age").alias("max_age"), F.max("limit").alias("limit")
    )

    postings = materialize(
        get_first_records(
            filter_valid_job_ids(raw), "job_title", "location", "posted_at"
        )
        .select(
            "job_id",
            "job_title",
            "location",
            "ingest_seq",
            parse_iso("posted_at").alias("posted_date"),
        )
        .withColumn(
            "age",
            seconds_between(F.col("posted_date"), max_subquery(raw, "fetched_at")),
        )
        .filter(F.col("age").between(0, max_subquery(criteria, "max_age")))
    )
    location = F.concat_ws("", F.lit(_ANY_LOCATION), F.lower("location"))
    hits = join_on_substring(
        postings, F.lower("job_title"), criteria.select("phrase").distinct()
    )
    hits = join_on_substring(hits, location, criteria.select("place").distinct())
    hits = broadcast_or_lookup(
        hits.select(*join_keys, *_NEWEST_FIRST), key_limits, join_keys
    ).filter("age <= max_age")

    # Bucket ranks by powers of two so that a search with a small limit never joins the tail of a long ranking.
    def rank_bucket(rank_col: str) -> Column:
        return F.length(F.bin(rank_col))

    rankings = materialize(
        leading_rows_each(hits, _NEWEST_FIRST, criteria, join_keys).drop(
            "limit", "max_age"
        )
    )
    bucketed_rankings = rankings.withColumn("tier", rank_bucket("position"))
    bucketed_criteria = criteria.withColumn(
        "tier", F.explode(F.sequence(F.lit(1), rank_bucket("limit")))
    )
    matches = (
        tiled_join(bucketed_criteria, bucketed_rankings, [*join_keys, "tier"])
        .filter("position <= limit AND age <= max_age")
        .select("search_id", "limit", *_NEWEST_FIRST)
        .distinct()
    )
    ranked = materialize(
        leading_rows_each(matches, _NEWEST_FIRST, criteria, ["search_id"]).drop(
            "limit", "age"
        )
    )
    enriched = lookup(ranked, postings, ["ingest_seq"])
    return enriched.select(
        "search_id", "position", "job_id", "job_title", "posted_date"
    )


def count_phrase_matches(jobs: DataFrame, searches: DataFrame) -> DataFrame:
    """For each phrase, count the searches that use it and the postings and internships whose title contains it."""
    search_counts = materialize(
        _explode_phrases(searches).groupBy("phrase").agg(F.count("*").alias("searches"))
    )
    hits = join_on_substring(
        jobs.select("title", "is_internship"),
        F.lower("title"),
        search_counts.select("phrase"),
    )
    return search_counts.join(
        hits.groupBy("phrase").agg(job_count(), internships()), "phrase", "left"
    ).fillna(0)


def select_max_coverage_phrases(
    jobs: DataFrame, searches: DataFrame, count: int = len(ROLE_PHRASES)
) -> DataFrame:
    """Greedily select up to ``count`` saved phrases to maximize internship coverage.

    Internships are pre-aggregated by their set of matching phrases, so each iteration is one pass over those
    counts. Ties go to the lexicographically smallest phrase.
    """
    titles = jobs.filter("is_internship").select("ingest_seq", "title")
    hits = join_on_substring(
        titles, F.lower("title"), _explode_phrases(searches).select("phrase").distinct()
    )
    phrase_sets = hits.groupBy("ingest_seq").agg(
        F.sort_array(F.collect_list("phrase")).alias("phrases")
    )
    uncovered = materialize(phrase_sets.groupBy("phrases").count())

    selected, total_covered = [], 0
    for step in range(1, count + 1):
        candidates = uncovered.select(F.explode("phrases").alias("phrase"), "count")
        best = (
            candidates.groupBy("phrase")
            .agg(F.sum("count").alias("gain"))
            .orderBy(F.desc("gain"), "phrase")
            .first()
        )
        if best is None:
            break
        total_covered += best.gain
        selected.append(
            dict(
                zip(
                    _PHRASE_SELECTION_SCHEMA.names,
                    (step, best.phrase, best.gain, total_covered),
                )
            )
        )
        uncovered = uncovered.filter(~F.array_contains("phrases", best.phrase))
    return jobs.sparkSession.createDataFrame(
        pa.Table.from_pylist(selected, _PHRASE_SELECTION_SCHEMA)
    )
