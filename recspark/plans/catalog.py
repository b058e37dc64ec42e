"""Jobs over the catalogue lines and the offer made to new users."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from recspark.operators import catalog as ops
from recspark.plans import inputs
from recspark.plans.reference_sql import CATALOG_CTE, OFFER_CTE, VALID_RATINGS_CTE, with_ctes
from recspark.session import scratch_path
from recspark.sources import catalog as catalog_source


def parse_movie_lines(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Valid catalogue rows; bad lines are set aside in ``out/bad_lines``.

    ``out`` is a fresh shared folder unless given.
    """
    bad_movie_lines(spark, base).write.parquet(f"{out or scratch_path(spark, 'parsed_movies')}/bad_lines")
    return inputs.catalog_rows(spark, base)


def bad_movie_lines(spark: SparkSession, base: str) -> DataFrame:
    return catalog_source.bad_movie_lines(inputs.movie_lines(spark, base))


def movie_catalog(spark: SparkSession, base: str) -> DataFrame:
    """One `movie_id, title` per catalogued id, without writing a table."""
    return inputs.catalog(spark, base)


def conflicting_movie_ids(spark: SparkSession, base: str) -> DataFrame:
    return ops.conflicting_ids(inputs.catalog_rows(spark, base))


def sample_movies(spark: SparkSession, base: str) -> DataFrame:
    return ops.sample_movies(inputs.catalog(spark, base), 0.2, 42)


def onboarding_movies(spark: SparkSession, base: str) -> DataFrame:
    return inputs.offered(spark, base)


_C = with_ctes(CATALOG_CTE)
PARSE_MOVIE_LINES_SQL = _C + " SELECT movie_id, title FROM movie_rows"
BAD_MOVIE_LINES_SQL = _C + " SELECT line FROM movie_checked WHERE movie_id IS NULL OR title IS NULL"
MOVIE_CATALOG_SQL = _C + " SELECT movie_id, title FROM catalog"
CONFLICTING_MOVIE_IDS_SQL = _C + """ SELECT movie_id, count(DISTINCT title) AS n_titles, max(title) AS kept_title
    FROM movie_rows GROUP BY movie_id HAVING count(DISTINCT title) >= 2"""
SAMPLE_MOVIES_SQL = _C + """ SELECT movie_id, title FROM catalog
    WHERE CAST('0x' || substr(md5('42:' || CAST(movie_id AS VARCHAR)), 1, 8) AS BIGINT) < 0.2 * 4294967296"""
ONBOARDING_MOVIES_SQL = with_ctes(VALID_RATINGS_CTE, CATALOG_CTE, OFFER_CTE) + \
    " SELECT movie_id, n_votes, title FROM offered"
