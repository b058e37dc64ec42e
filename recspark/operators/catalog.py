"""Catalogue operators: one title per id, titles on other rows, sampling."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recspark.functions.sampling import keep_fraction


def unique_titles(movies: DataFrame) -> DataFrame:
    """`movie_id, title`: one row per id, the greatest title in code-point order.

    Taking the maximum makes the result independent of row order, so
    merging the same lines again, in any order or batches, changes nothing.
    """
    return movies.groupBy("movie_id").agg(F.max("title").alias("title"))


def conflicting_ids(movies: DataFrame) -> DataFrame:
    """Ids listed with two or more distinct titles, and the title that is kept."""
    return (movies.groupBy("movie_id")
            .agg(F.count_distinct("title").alias("n_titles"), F.max("title").alias("kept_title"))
            .where(F.col("n_titles") >= 2))


def attach_titles(df: DataFrame, catalog: DataFrame) -> DataFrame:
    """Left join of the catalogue title; rows are never dropped or multiplied.

    ``catalog`` must hold one row per movie_id (see unique_titles).  The
    catalogue grows only with the number of movies, so adaptive execution
    normally turns this into a broadcast join at run time.
    """
    return df.join(catalog.select("movie_id", "title"), "movie_id", "left")


def sample_movies(catalog: DataFrame, fraction: float = 0.2, seed: int = 42) -> DataFrame:
    """Repeatable Bernoulli sample of catalogue rows, decided per movie_id."""
    return catalog.where(keep_fraction("movie_id", fraction, seed))


def orphan_rated_movies(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Rated movies with no valid catalogue line: votes and distinct users."""
    known = movies.select("movie_id").distinct()
    return (ratings.join(known, "movie_id", "left_anti")
            .groupBy("movie_id")
            .agg(F.count(F.lit(1)).alias("n_votes"), F.count_distinct("user_id").alias("n_users")))
