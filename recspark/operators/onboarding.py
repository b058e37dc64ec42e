"""Offering popular titles to new users and summarising what they answered."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recspark.functions.sampling import keep_fraction
from recspark.operators.catalog import attach_titles
from recspark.operators.votes import top_voted


def onboarding_movies(ratings: DataFrame, catalog: DataFrame, n: int = 50,
                      fraction: float = 0.2, seed: int = 42) -> DataFrame:
    """`movie_id, n_votes, title`: the top ``n`` by votes, then a seeded sample.

    The result is at most ``n`` rows, so later joins may broadcast it.
    """
    top = top_voted(ratings, n).where(keep_fraction("movie_id", fraction, seed))
    return attach_titles(top.select("movie_id", "n_votes"), catalog)


def new_user_summary(classified_answers: DataFrame, user_factors: DataFrame) -> DataFrame:
    """Per answering user: answers, usable ratings, rejects by reason, saved vector, times.

    ``classified_answers`` is the output of classify_answers.
    """
    reason = F.col("reason")
    per_user = classified_answers.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_answers"),
        F.count_if(reason.isNull()).alias("n_personal"),
        F.count_if(reason == "bad_entry").alias("n_bad_entry"),
        F.count_if(reason == "not_offered").alias("n_not_offered"),
        F.min("entered_at").alias("first_answer_at"),
        F.max("entered_at").alias("last_answer_at"),
    )
    vectors = user_factors.select(F.col("user_id").cast("bigint"), F.lit(True).alias("v"))
    return (per_user.join(vectors, "user_id", "left")
            .select("user_id", "n_answers", "n_personal", "n_bad_entry", "n_not_offered",
                    F.coalesce("v", F.lit(False)).alias("has_vector"),
                    "first_answer_at", "last_answer_at"))
