"""How good ranked lists are, judged by what users later turn out to like."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def ranking_measures(lists: DataFrame, liked: DataFrame) -> DataFrame:
    """One row `n_users, hit_rate, recall, mrr` over the users of ``liked``.

    ``lists`` holds `user_id, movie_id, rank` and ``liked`` distinct `user_id, movie_id`.  hit_rate is the
    share of users with a liked movie on their list, recall the mean share of liked movies listed and mrr
    the mean of 1 / rank of the first one, 0 if none is listed.  All are NULL without users.
    """
    per_user = (liked.join(lists.select("user_id", "movie_id", "rank"), ["user_id", "movie_id"], "left").groupBy("user_id")
                .agg(F.count(F.lit(1)).alias("n_liked"), F.count("rank").alias("n_listed"), F.min("rank").alias("first")))
    return per_user.agg(F.count(F.lit(1)).alias("n_users"), F.avg((F.col("n_listed") > 0).cast("double")).alias("hit_rate"),
                        F.avg(F.col("n_listed") / F.col("n_liked")).alias("recall"),
                        F.avg(F.coalesce(1 / F.col("first"), F.lit(0.0))).alias("mrr"))
