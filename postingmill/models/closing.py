"""Predict closing risk: the probability that an open posting will not be observed again."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postingmill.functions.times import (
    SECONDS_PER_DAY,
    max_subquery,
    parse_iso,
    seconds_between,
)
from postingmill.lifecycle.presence import OPEN_WITHIN_DAYS
from postingmill.models import learning
from postingmill.postings import filter_valid_job_ids
from postingmill.workspace import materialize

HORIZON_DAYS = 14

# Training cutoffs, in days before the scoring cutoff. All of their outcomes are known by the scoring cutoff.
_TRAINING_CUTOFF_DAYS = (14, 21)

_AGE_BUCKET_BOUNDARIES = (4, 8, 12, 16, 20, 24, 28, 32, 36, 45, 60)


def predict_closing_risk(
    raw: DataFrame, max_iterations: int = learning.MAX_ITERATIONS
) -> DataFrame:
    """Score postings that were open 14 days before the last fetch, alongside the actual ``closed`` outcome.

    The model is trained on snapshots at earlier cutoffs, so data fetched after the scoring cutoff cannot
    leak into ``risk``.
    """
    snapshots = materialize(_build_cutoff_snapshots(raw))
    tokens = learning.tokens(
        learning.steps("days_since_posted", _AGE_BUCKET_BOUNDARIES),
        learning.steps("days_since_found", _AGE_BUCKET_BOUNDARIES),
        learning.steps("days_since_seen", (2, 4, 6)),
        learning.steps("recent_sightings", (2, 3)),
    )
    features = snapshots.select("job_id", "cut_off", "closed", tokens)
    examples = features.filter("cut_off > 0").select(
        "tokens", F.col("closed").alias("label"), F.lit(1).alias("weight")
    )
    scored = learning.predict_probability(
        examples, features.filter("cut_off = 0"), max_iterations
    )
    return scored.select("job_id", "closed", F.col("prediction").alias("risk"))


def _build_cutoff_snapshots(raw: DataFrame) -> DataFrame:
    """Build point-in-time features and a ``closed`` label for every posting that was open at each cutoff."""
    last_fetched_at = max_subquery(raw, "fetched_at")
    records = filter_valid_job_ids(raw).select(
        "job_id",
        seconds_between(F.col("fetched_at"), last_fetched_at).alias("fetched"),
        seconds_between(parse_iso("posted_at"), last_fetched_at).alias("posted"),
    )
    offset_seconds = (F.col("cut_off") + HORIZON_DAYS) * SECONDS_PER_DAY
    records_by_cutoff = records.withColumn(
        "cut_off", F.explode(F.lit([0, *_TRAINING_CUTOFF_DAYS]))
    ).withColumns(
        {
            name: (F.col(name) - offset_seconds).cast("double") / SECONDS_PER_DAY
            for name in ("fetched", "posted")
        }
    )
    fetch_age_days = F.col("fetched")
    known_at_cutoff = fetch_age_days >= 0
    return (
        records_by_cutoff.filter(fetch_age_days >= -HORIZON_DAYS)
        .groupBy("job_id", "cut_off")
        .agg(
            F.bool_and(known_at_cutoff).alias("closed"),
            F.max(F.when(known_at_cutoff, F.col("posted"))).alias("days_since_posted"),
            F.max(F.when(known_at_cutoff, fetch_age_days)).alias("days_since_found"),
            F.min(F.when(known_at_cutoff, fetch_age_days)).alias("days_since_seen"),
            F.count_if(fetch_age_days.between(0, OPEN_WITHIN_DAYS)).alias(
                "recent_sightings"
            ),
        )
        .filter("recent_sightings > 0")
    )
