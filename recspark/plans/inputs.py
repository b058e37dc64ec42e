"""The typed frames most jobs start from, derived from the raw input tables.

Raw inputs:
    rating_lines(line, file)      rating log lines and the file they arrived in
    movie_lines(line)             catalogue lines
    answers(answer_id, user_id, movie_id, entry, entered_at)
    user_factors(user_id, features), movie_factors(movie_id, features)
    text_lines(path, line_no, line)
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from recspark.operators.catalog import unique_titles
from recspark.operators.onboarding import onboarding_movies
from recspark.operators.splits import split_ratings
from recspark.sources import answers as answer_source
from recspark.sources.catalog import parse_movie_lines
from recspark.sources.ratings import classify_rating_lines, parse_rating_lines
from recspark.sources.tables import read_table


def rating_lines(spark: SparkSession, base: str) -> DataFrame:
    """Raw rating lines with the file they arrived in."""
    return read_table(spark, base, "rating_lines")


def movie_lines(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "movie_lines")


def classified_ratings(spark: SparkSession, base: str) -> DataFrame:
    return classify_rating_lines(rating_lines(spark, base))


def ratings_with_file(spark: SparkSession, base: str) -> DataFrame:
    """Valid rating rows `user_id, movie_id, rating, ts, file`."""
    return parse_rating_lines(rating_lines(spark, base))


def ratings(spark: SparkSession, base: str) -> DataFrame:
    """Valid rating rows `user_id, movie_id, rating, ts`."""
    return parse_rating_lines(rating_lines(spark, base), keep=())


def catalog_rows(spark: SparkSession, base: str) -> DataFrame:
    """Valid catalogue lines `movie_id, title`, repeats kept."""
    return parse_movie_lines(movie_lines(spark, base))


def catalog(spark: SparkSession, base: str) -> DataFrame:
    """The catalogue: one `movie_id, title` per id."""
    return unique_titles(catalog_rows(spark, base))


def labelled(spark: SparkSession, base: str) -> DataFrame:
    """Valid rating rows with their `split`."""
    return split_ratings(ratings(spark, base))


def offered(spark: SparkSession, base: str) -> DataFrame:
    """The movies offered to new users: `movie_id, n_votes, title`."""
    return onboarding_movies(ratings(spark, base), catalog(spark, base))


def answers(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "answers")


def classified_answers(spark: SparkSession, base: str) -> DataFrame:
    return answer_source.classify_answers(answers(spark, base), offered(spark, base))


def personal(spark: SparkSession, base: str) -> DataFrame:
    """Personal ratings `answer_id, user_id, movie_id, rating`."""
    return answer_source.personal_ratings(answers(spark, base), offered(spark, base))
