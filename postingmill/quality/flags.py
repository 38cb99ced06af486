"""Evaluate the keyword-based internship rule against manual labels."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postingmill.functions.fields import is_internship
from postingmill.functions.text import words
from postingmill.postings import get_first_records, filter_valid_job_ids


def review_verdicts(reviews_df: DataFrame) -> DataFrame:
    """Return the majority ``verdict`` per reviewed ``job_id``, or null on a tie. Duplicate rows count once."""
    vote_margin = F.sum(F.when(F.col("real_internship"), 1).otherwise(-1))
    labeled_df = reviews_df.filter(F.isnotnull("real_internship")).distinct()
    return labeled_df.groupBy("job_id").agg(
        F.when(vote_margin != 0, vote_margin > 0).alias("verdict")
    )


def internship_flag_audit(raw_df: DataFrame, reviews_df: DataFrame) -> DataFrame:
    """Count postings, majority verdicts and confirmed internships per title word that triggered the rule.

    Unflagged postings have a null ``trigger_word``, so that row's ``confirmed`` counts false negatives.
    """
    trigger_word = F.get(F.filter(words("job_title"), is_internship), 0)
    triggers_df = get_first_records(filter_valid_job_ids(raw_df), "job_title").select(
        "job_id", trigger_word.alias("trigger_word")
    )
    return (
        triggers_df.join(review_verdicts(reviews_df), "job_id", "left")
        .groupBy("trigger_word")
        .agg(
            F.count("*").alias("postings"),
            F.count("verdict").alias("reviewed"),
            F.count_if("verdict").alias("confirmed"),
        )
    )
