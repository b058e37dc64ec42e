"""Counting and ranking over typed rating rows `user_id, movie_id, rating, ts`.

Every aggregate here is planned by Catalyst as a partial (map-side)
aggregate followed by one shuffle on the grouping key, so a movie holding a
large share of all rows costs one pre-aggregated row per input partition,
not a hot task.  Distinct counts are planned with a first shuffle on
(key, distinct column), which spreads a hot key as well.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from recspark.functions.times import utc_day, utc_year


def movie_votes(ratings: DataFrame) -> DataFrame:
    """`movie_id, n_votes`: rows per movie, whatever the score; repeats count."""
    return ratings.groupBy("movie_id").agg(F.count(F.lit(1)).alias("n_votes"))


def rank_top(df: DataFrame, n: int, order: list, by: list | None = None,
             rank_col: str = "rank") -> DataFrame:
    """Keep the first ``n`` rows by ``order`` (per ``by`` group if given), ranked from 1.

    Without groups this plans as a TakeOrderedAndProject (each partition
    keeps its own n, then n per partition are merged), and the numbering
    runs over at most n rows.  With groups the row_number filter becomes a
    WindowGroupLimit, which trims every group to n before the shuffle.
    """
    if by:
        w = Window.partitionBy(*by).orderBy(*order)
        return (df.withColumn(rank_col, F.row_number().over(w).cast("int"))
                .where(F.col(rank_col) <= n))
    top = df.orderBy(*order).limit(n)
    return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_voted(ratings: DataFrame, n: int = 50) -> DataFrame:
    """`rank, movie_id, n_votes`: the n most-rated movies, ties by movie_id."""
    ranked = rank_top(movie_votes(ratings), n, [F.desc("n_votes"), F.asc("movie_id")])
    return ranked.select("rank", "movie_id", "n_votes")


def top_voted_per_year(ratings: DataFrame, n: int = 10) -> DataFrame:
    """`year, rank, movie_id, n_votes`: the n most-rated movies of each UTC year."""
    counts = (ratings.groupBy(utc_year("ts").alias("year"), "movie_id")
              .agg(F.count(F.lit(1)).alias("n_votes")))
    ranked = rank_top(counts, n, [F.desc("n_votes"), F.asc("movie_id")], by=["year"])
    return ranked.select(F.col("year").cast("int"), "rank", "movie_id", "n_votes")


def rating_stats(ratings: DataFrame) -> DataFrame:
    """One row `n_ratings, n_users, n_movies` with exact distinct counts."""
    return ratings.agg(
        F.count(F.lit(1)).alias("n_ratings"),
        F.count_distinct("user_id").alias("n_users"),
        F.count_distinct("movie_id").alias("n_movies"),
    )


def movie_rating_summary(ratings: DataFrame) -> DataFrame:
    """Per rated movie: votes, distinct raters, mean, lowest and highest rating."""
    return ratings.groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("n_votes"),
        F.count_distinct("user_id").alias("n_users"),
        F.avg("rating").alias("mean_rating"),
        F.min("rating").alias("min_rating"),
        F.max("rating").alias("max_rating"),
    )


def user_activity_summary(ratings: DataFrame) -> DataFrame:
    """Per user: ratings, distinct movies, mean rating, first and last time."""
    return ratings.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_ratings"),
        F.count_distinct("movie_id").alias("n_movies"),
        F.avg("rating").alias("mean_rating"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )


def rating_value_histogram(ratings: DataFrame) -> DataFrame:
    """Per rating value: rows and distinct users giving it."""
    return ratings.groupBy("rating").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("user_id").alias("n_users"),
    )


def daily_rating_counts(ratings: DataFrame) -> DataFrame:
    """Per UTC day of rating time: rows and distinct raters."""
    return ratings.groupBy(utc_day("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("n_ratings"),
        F.count_distinct("user_id").alias("n_users"),
    )
