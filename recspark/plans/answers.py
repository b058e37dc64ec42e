"""Jobs over new users' answers: personal ratings, rejects and per-user summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recspark.operators.onboarding import new_user_summary as summarise
from recspark.operators.recommend import candidate_pairs as pairs_for
from recspark.plans import inputs
from recspark.plans.reference_sql import CATALOG_CTE, OFFER_CTE, VALID_RATINGS_CTE, with_ctes
from recspark.sources import answers as answer_source
from recspark.sources.tables import read_table


def personal_ratings(spark: SparkSession, base: str) -> DataFrame:
    return inputs.personal(spark, base)


def bad_answers(spark: SparkSession, base: str) -> DataFrame:
    return answer_source.bad_answers(inputs.answers(spark, base), inputs.offered(spark, base))


def new_user_summary(spark: SparkSession, base: str) -> DataFrame:
    return summarise(inputs.classified_answers(spark, base), read_table(spark, base, "user_factors"))


def new_user_rated(spark: SparkSession, base: str) -> DataFrame:
    """`user_id, rated`: each new user with personal ratings and the movies they rated.

    A user's list is bounded by the number of offered movies.
    """
    return (inputs.personal(spark, base).groupBy("user_id")
            .agg(F.collect_set("movie_id").alias("rated")))


def candidate_pairs(spark: SparkSession, base: str) -> DataFrame:
    return pairs_for(new_user_rated(spark, base), inputs.catalog(spark, base))


_RCP = with_ctes(VALID_RATINGS_CTE, CATALOG_CTE, OFFER_CTE)
PERSONAL_RATINGS_SQL = _RCP + " SELECT answer_id, user_id, movie_id, rating FROM personal"
BAD_ANSWERS_SQL = _RCP + """ SELECT answer_id, user_id, movie_id, entry,
    CASE WHEN NOT is_offered THEN 'not_offered' ELSE 'bad_entry' END AS reason
    FROM answer_checked WHERE NOT is_offered OR score IS NULL"""
NEW_USER_SUMMARY_SQL = _RCP + """ SELECT a.user_id, count(*) AS n_answers,
    count(*) FILTER (WHERE is_offered AND score IS NOT NULL) AS n_personal,
    count(*) FILTER (WHERE is_offered AND score IS NULL) AS n_bad_entry,
    count(*) FILTER (WHERE NOT is_offered) AS n_not_offered,
    bool_or(f.user_id IS NOT NULL) AS has_vector,
    min(a.entered_at) AS first_answer_at, max(a.entered_at) AS last_answer_at
    FROM answer_checked a LEFT JOIN user_factors f ON a.user_id = f.user_id GROUP BY a.user_id"""
CANDIDATE_PAIRS_SQL = _RCP + """ SELECT u.user_id, c.movie_id
    FROM (SELECT DISTINCT user_id FROM personal) u, catalog c
    WHERE NOT EXISTS (SELECT 1 FROM personal p WHERE p.user_id = u.user_id AND p.movie_id = c.movie_id)"""
