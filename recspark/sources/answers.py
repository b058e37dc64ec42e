"""New users' typed-in scores into personal rating rows.

An answer gives a personal rating when its movie was offered to users and
its entry, trimmed of spaces and tabs, is an optional sign and ASCII digits
within 32-bit range.  No range check is applied to the score itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recspark.functions.parsing import ENTRY_BLANKS, strict_int, strip


def classify_answers(answers: DataFrame, offered: DataFrame) -> DataFrame:
    """Every answer with `score` (NULL if not an integer), `offered` and `reason`.

    ``offered`` holds one row per offered `movie_id`; it is a top-k sample,
    so its size is bounded by the offer size and it is broadcast.
    """
    offer = F.broadcast(offered.select(F.col("movie_id").cast("bigint").alias("offered_id"))
                        .distinct())
    joined = answers.join(offer, answers["movie_id"] == offer["offered_id"], "left")
    score = strict_int(strip(F.col("entry"), ENTRY_BLANKS))
    return joined.select(
        *[answers[c] for c in answers.columns],
        score.alias("score"),
        F.col("offered_id").isNotNull().alias("offered"),
    ).withColumn(
        "reason",
        F.when(~F.col("offered"), F.lit("not_offered"))
         .when(F.col("score").isNull(), F.lit("bad_entry")),
    )


def personal_ratings(answers: DataFrame, offered: DataFrame) -> DataFrame:
    """`answer_id, user_id int, movie_id int, rating double` for usable answers."""
    return (classify_answers(answers, offered).where(F.col("reason").isNull())
            .select("answer_id",
                    F.col("user_id").cast("int").alias("user_id"),
                    F.col("movie_id").cast("int").alias("movie_id"),
                    F.col("score").cast("double").alias("rating")))


def bad_answers(answers: DataFrame, offered: DataFrame) -> DataFrame:
    """Answers that give no personal rating, copied, with `reason`."""
    return (classify_answers(answers, offered).where(F.col("reason").isNotNull())
            .select("answer_id", "user_id", "movie_id", "entry", "reason"))
