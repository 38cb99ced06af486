"""Classify all postings by title, training on the manually labeled subset.

Postings reviewed within 28 days of the latest review are ``held_out``: all of their reviews are excluded from
training, so they measure how well a model generalizes to new postings.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postingmill.functions.fields import is_internship
from postingmill.functions.text import word_set
from postingmill.functions.times import days, max_subquery
from postingmill.models import learning
from postingmill.models.learning import MAX_ITERATIONS
from postingmill.operators.broadcasting import disable_broadcast
from postingmill.postings import get_first_records, filter_valid_job_ids
from postingmill.workspace import materialize

HELD_OUT_DAYS = 28


def classify_internships(
    raw: DataFrame, reviews: DataFrame, max_iterations: int = MAX_ITERATIONS
) -> DataFrame:
    """Predict each posting's probability of being a real internship, alongside the keyword-based flag."""
    postings = _prepare_postings(raw, reviews)
    scored = learning.predict_probability(
        _build_training_examples(postings, reviews, "real_internship"),
        postings,
        max_iterations,
    )
    return scored.select(
        "job_id",
        "held_out",
        "keyword_flag",
        F.col("prediction").alias("probability"),
        (F.col("prediction") >= 0.5).alias("predicted"),
    )


def classify_role_families(
    raw: DataFrame, reviews: DataFrame, max_iterations: int = MAX_ITERATIONS
) -> DataFrame:
    """Predict each posting's most likely role family."""
    postings = _prepare_postings(raw, reviews)
    scored = learning.classify(
        _build_training_examples(postings, reviews, "role_family"),
        postings,
        max_iterations,
    )
    return scored.select(
        "job_id", "held_out", F.col("prediction").alias("predicted_family")
    )


def _prepare_postings(raw: DataFrame, reviews: DataFrame) -> DataFrame:
    recent_reviews = reviews.filter(
        F.col("reviewed_at")
        >= max_subquery(reviews, "reviewed_at") - days(HELD_OUT_DAYS)
    )
    held_out = recent_reviews.select("job_id", F.lit(True).alias("held_out")).distinct()
    titles = get_first_records(filter_valid_job_ids(raw), "job_title").select(
        "job_id",
        learning.tokens(word_set("job_title")),
        is_internship("job_title").alias("keyword_flag"),
    )
    return materialize(
        titles.join(disable_broadcast(held_out), "job_id", "left").fillna(
            False, ["held_out"]
        )
    )


def _build_training_examples(
    postings: DataFrame, reviews: DataFrame, label_col: str
) -> DataFrame:
    """Build weighted examples from reviews. Exact duplicates count once; conflicting reviews all count."""
    labeled_reviews = reviews.filter(F.isnotnull(label_col)).distinct()
    votes = labeled_reviews.groupBy("job_id", F.col(label_col).alias("label")).agg(
        F.count("*").alias("weight")
    )
    # Spark's size estimate assumes one element per array, so it would wrongly broadcast the whole postings table.
    return (
        disable_broadcast(postings.filter("NOT held_out"))
        .join(votes, "job_id")
        .select("tokens", "label", "weight")
    )
