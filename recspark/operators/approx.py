"""Sketch-based aggregates: fixed memory per task whatever the data size.

Distinct counts use HyperLogLog++ (relative standard deviation 1 %),
quantiles the Greenwald-Khanna summary behind percentile_approx (rank
error 1 / accuracy), heavy hitters the frequent-items sketch behind
approx_top_k.  All of them merge partial sketches map-side, so a hot key
never gathers its rows in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recspark.functions.times import utc_day

DISTINCT_RSD = 0.01
QUANTILE_ACCURACY = 10000
# Counters kept by the frequent-items sketch per task.  Its count error is at
# most 3.5 / capacity of all rows, and counts are exact while the number of
# distinct keys stays below the capacity.
TOP_K_CAPACITY = 100000


def approx_distinct_counts(ratings: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """One row: exact `n_ratings`, estimated distinct users and movies."""
    return ratings.agg(
        F.count(F.lit(1)).alias("n_ratings"),
        F.approx_count_distinct("user_id", rsd).alias("n_users_est"),
        F.approx_count_distinct("movie_id", rsd).alias("n_movies_est"),
    )


def approx_daily_active_users(ratings: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Per UTC day: exact row count and estimated distinct users."""
    return ratings.groupBy(utc_day("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("n_ratings"),
        F.approx_count_distinct("user_id", rsd).alias("n_users_est"),
    )


def approx_top_voted(ratings: DataFrame, n: int = 50, capacity: int = TOP_K_CAPACITY) -> DataFrame:
    """`rank, movie_id, n_votes_est`: the most-rated movies from a frequent-items sketch.

    One pass builds the sketch.  It only reports movies it can vouch for, so
    the list may hold fewer than n once distinct movies far exceed the
    capacity.  Only the at most n reported movies reach the driver.
    """
    spark = ratings.sparkSession
    row = ratings.agg(
        F.expr(f"approx_top_k(movie_id, {int(n)}, {int(capacity)})").alias("top")).first()
    top = row["top"] or []
    items = sorted(((int(t["item"]), int(t["count"])) for t in top), key=lambda x: (-x[1], x[0]))
    rows = [(i + 1, m, c) for i, (m, c) in enumerate(items[:n])]
    return spark.createDataFrame(rows, "rank int, movie_id int, n_votes_est bigint")


def approx_movie_rating_quantiles(ratings: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per movie: exact vote count, approximate median and 90th-percentile rating."""
    q = F.percentile_approx("rating", [0.5, 0.9], accuracy)
    return (ratings.groupBy("movie_id")
            .agg(F.count(F.lit(1)).alias("n_votes"), q.alias("q"))
            .select("movie_id", "n_votes", F.col("q")[0].alias("median_rating"),
                    F.col("q")[1].alias("p90_rating")))


def approx_user_activity_percentiles(ratings: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """One row: users, the largest per-user count, and approximate p50, p90, p99 of counts."""
    per_user = ratings.groupBy("user_id").agg(F.count(F.lit(1)).alias("c"))
    q = F.percentile_approx("c", [0.5, 0.9, 0.99], accuracy)
    return per_user.agg(F.count(F.lit(1)).alias("n_users"), F.max("c").alias("max_count"),
                        q.alias("q")).select(
        "n_users", "max_count", F.col("q")[0].cast("bigint").alias("p50"),
        F.col("q")[1].cast("bigint").alias("p90"), F.col("q")[2].cast("bigint").alias("p99"))
