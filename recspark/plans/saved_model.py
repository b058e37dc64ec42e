"""Jobs that score with the saved factor model `user_factors` / `movie_factors`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recspark.operators import factors, recommend, similar
from recspark.operators.catalog import attach_titles
from recspark.operators.splits import SPLITS, add_personal
from recspark.plans import inputs
from recspark.plans.answers import new_user_rated
from recspark.plans.reference_sql import CATALOG_CTE, OFFER_CTE, VALID_RATINGS_CTE, with_ctes
from recspark.sources.tables import read_table

SAVED_RANK = 8


def saved_model(spark: SparkSession, base: str) -> factors.FactorModel:
    return factors.FactorModel.from_saved(read_table(spark, base, "user_factors"),
                                          read_table(spark, base, "movie_factors"), SAVED_RANK)


def catalog_vectors(catalog: DataFrame, model: factors.FactorModel) -> DataFrame:
    """`movie_id, features` for catalogue movies that have a vector."""
    return model.movie_vectors("features").join(catalog.select("movie_id"), "movie_id")


def predict_ratings_fixed(spark: SparkSession, base: str) -> DataFrame:
    return factors.predict(saved_model(spark, base), inputs.labelled(spark, base))


def split_rmse_fixed(spark: SparkSession, base: str) -> DataFrame:
    """Per split: RMSE of the saved model, rows scored and rows dropped, in one pass."""
    model = saved_model(spark, base)
    rows = (inputs.labelled(spark, base)
            .join(model.user_vectors(), "user_id", "left")
            .join(model.movie_vectors(), "movie_id", "left"))
    scored = F.col("user_features").isNotNull() & F.col("movie_features").isNotNull()
    err = F.col("rating") - factors.dot("user_features", "movie_features", model.rank)
    aggs = []
    for s in SPLITS:
        here = F.col("split") == s
        aggs += [F.sqrt(F.avg(F.when(here & scored, err * err))).alias(f"{s}_rmse"),
                 F.count_if(here & scored).alias(f"{s}_scored"),
                 F.count_if(here & ~scored).alias(f"{s}_dropped")]
    return rows.agg(*aggs).select(F.explode(F.array(*[
        F.struct(F.lit(s).alias("split"), F.col(f"{s}_rmse").alias("rmse"),
                 F.col(f"{s}_scored").alias("n_scored"), F.col(f"{s}_dropped").alias("n_dropped"))
        for s in SPLITS])).alias("r")).select("r.*")


def validation_rmse_reference_join(spark: SparkSession, base: str) -> DataFrame:
    """Validation RMSE with personal ratings included, counted as a (user, movie) pair join counts it."""
    rows = add_personal(inputs.labelled(spark, base), inputs.personal(spark, base), "all")
    val = rows.where(F.col("split") == "validation")
    return factors.rmse_pairs_joined(factors.predict(saved_model(spark, base), val))


def new_user_predictions_fixed(spark: SparkSession, base: str) -> DataFrame:
    model = saved_model(spark, base)
    users = new_user_rated(spark, base).join(model.user_vectors("features"), "user_id")
    return recommend.score_unrated(users, catalog_vectors(inputs.catalog(spark, base), model), model.rank)


def recommend_fixed(spark: SparkSession, base: str, k: int = 50) -> DataFrame:
    """Each new user's k best unrated catalogue movies under the saved model, with titles."""
    model = saved_model(spark, base)
    catalog = inputs.catalog(spark, base)
    users = new_user_rated(spark, base).join(model.user_vectors("features"), "user_id")
    recs = recommend.top_k_unrated(users, catalog_vectors(catalog, model), k, model.rank)
    return attach_titles(recs, catalog).select("user_id", "rank", "movie_id", "title", "prediction")


def recommend_folded_in_users(spark: SparkSession, base: str, k: int = 50) -> DataFrame:
    """Each new user's k best unrated catalogue movies, from a vector fitted to their own answers.

    Users need no saved vector: theirs solves the least squares of their personal ratings against the saved
    movie vectors (reg 0.5), and so depends on no other user.  Those who rated no movie with a vector get no rows.
    """
    catalog, personal = inputs.catalog(spark, base), inputs.personal(spark, base)
    fitted = factors.als_half_step(personal, read_table(spark, base, "movie_factors"), SAVED_RANK, 0.5)
    recs = recommend.top_k_unrated(recommend.rated_sets(personal).join(fitted, "user_id"),
                                   catalog_vectors(catalog, saved_model(spark, base)), k, SAVED_RANK)
    return attach_titles(recs, catalog).select("user_id", "rank", "movie_id", "title", "prediction")


def recommend_all_users_fixed(spark: SparkSession, base: str, k: int = 50) -> DataFrame:
    """Every rating user's k best catalogue movies they have not rated, saved model."""
    model = saved_model(spark, base)
    users = recommend.rated_sets(inputs.ratings(spark, base)).join(
        model.user_vectors("features"), "user_id")
    return recommend.top_k_unrated(users, catalog_vectors(inputs.catalog(spark, base), model),
                                   k, model.rank)


def similar_movies_fixed(spark: SparkSession, base: str, k: int = 50) -> DataFrame:
    """For every catalogue movie, the k movies nearest to it in taste: by the cosine of their saved vectors."""
    catalog = inputs.catalog(spark, base)
    rows = catalog_vectors(catalog, saved_model(spark, base)).withColumnRenamed("movie_id", "id")
    found = similar.most_similar(rows, SAVED_RANK, k).withColumnRenamed("similar_id", "movie_id")
    return attach_titles(found, catalog).select(F.col("id").alias("movie_id"), "rank", F.col("movie_id").alias("similar_movie_id"),
                                                F.col("title").alias("similar_title"), "similarity")


def user_validation_error_fixed(spark: SparkSession, base: str) -> DataFrame:
    """Per user with scored validation rows: rows scored and RMSE under the saved model.

    Finds the users the model serves worst; users without a vector, and rows
    whose movie has none, are left out.
    """
    val = inputs.labelled(spark, base).where(F.col("split") == "validation")
    err = F.col("rating") - F.col("prediction")
    return (factors.predict(saved_model(spark, base), val).groupBy("user_id")
            .agg(F.count(F.lit(1)).alias("n_scored"), F.sqrt(F.avg(err * err)).alias("rmse")))


def recommendation_coverage_fixed(spark: SparkSession, base: str, k: int = 50) -> DataFrame:
    """How much of the catalogue the saved model's top-k lists reach, over all rating users.

    One row: catalogue movies with a vector, distinct movies appearing in
    some user's list, their share, and the number of users served.
    """
    model = saved_model(spark, base)
    movies = catalog_vectors(inputs.catalog(spark, base), model)
    recs = recommend_all_users_fixed(spark, base, k)
    listed = recs.agg(F.count_distinct("movie_id").alias("n_recommended"),
                      F.count_distinct("user_id").alias("n_users"))
    total = movies.agg(F.count(F.lit(1)).alias("n_candidates"))
    parts = listed.unionByName(total, allowMissingColumns=True)
    folded = parts.agg(*[F.coalesce(F.max(c), F.lit(0)).cast("bigint").alias(c)
                         for c in ("n_candidates", "n_recommended", "n_users")])
    return folded.select("n_candidates", "n_recommended",
                         F.try_divide("n_recommended", "n_candidates").alias("coverage"), "n_users")


def als_user_half_step(spark: SparkSession, base: str) -> DataFrame:
    """Each training user's least-squares vector given the saved movie vectors (reg 0.5)."""
    train = inputs.labelled(spark, base).where(F.col("split") == "train")
    return factors.als_half_step(train, read_table(spark, base, "movie_factors"), SAVED_RANK, 0.5)


def als_refine_from_saved(spark: SparkSession, base: str, rounds: int = 5) -> DataFrame:
    """The saved model after ``rounds`` more alternating least-squares rounds (reg 0.5)."""
    train = inputs.labelled(spark, base).where(F.col("split") == "train")
    return factors.als_refine(train, saved_model(spark, base), rounds, 0.5).sides()


_R = with_ctes(VALID_RATINGS_CTE)
_DOT = "list_dot_product(CAST(u.features AS DOUBLE[]), CAST(m.features AS DOUBLE[]))"
PREDICT_RATINGS_FIXED_SQL = _R + f""" SELECT l.user_id, l.movie_id, l.rating, l.ts, l.split, {_DOT} AS prediction
    FROM labelled l JOIN user_factors u ON l.user_id = u.user_id JOIN movie_factors m ON l.movie_id = m.movie_id"""
SPLIT_RMSE_FIXED_SQL = _R + f""", s AS (
        SELECT l.split, CASE WHEN u.user_id IS NOT NULL AND m.movie_id IS NOT NULL
                             THEN (l.rating - {_DOT}) END AS err
        FROM labelled l LEFT JOIN user_factors u ON l.user_id = u.user_id
        LEFT JOIN movie_factors m ON l.movie_id = m.movie_id),
    names AS (SELECT * FROM (VALUES ('train'), ('validation'), ('test')) t(split))
    SELECT n.split, sqrt(avg(err * err)) AS rmse, count(err) AS n_scored,
        count(s.split) - count(err) AS n_dropped
    FROM names n LEFT JOIN s ON s.split = n.split GROUP BY n.split"""
VALIDATION_RMSE_REFERENCE_JOIN_SQL = with_ctes(VALID_RATINGS_CTE, CATALOG_CTE, OFFER_CTE) + f""",
    v AS (SELECT user_id, movie_id, rating FROM labelled WHERE split = 'validation'
          UNION ALL SELECT user_id, movie_id, rating FROM personal),
    scored AS (SELECT v.user_id, v.movie_id, v.rating, {_DOT} AS prediction
          FROM v JOIN user_factors u ON v.user_id = u.user_id JOIN movie_factors m ON v.movie_id = m.movie_id)
    SELECT sqrt(avg((a.rating - b.prediction) * (a.rating - b.prediction))) AS rmse, count(*) AS n_joined
    FROM scored a JOIN scored b ON a.user_id = b.user_id AND a.movie_id = b.movie_id"""
NEW_USER_PREDICTIONS_FIXED_SQL = with_ctes(VALID_RATINGS_CTE, CATALOG_CTE, OFFER_CTE) + f""",
    pairs AS (SELECT u.user_id, c.movie_id FROM (SELECT DISTINCT user_id FROM personal) u, catalog c
        WHERE NOT EXISTS (SELECT 1 FROM personal p WHERE p.user_id = u.user_id AND p.movie_id = c.movie_id))
    SELECT p.user_id, p.movie_id, {_DOT} AS prediction FROM pairs p
    JOIN user_factors u ON p.user_id = u.user_id JOIN movie_factors m ON p.movie_id = m.movie_id"""
RECOMMEND_FIXED_SQL = with_ctes(VALID_RATINGS_CTE, CATALOG_CTE, OFFER_CTE) + f""",
    pairs AS (SELECT u.user_id, c.movie_id, c.title FROM (SELECT DISTINCT user_id FROM personal) u, catalog c
        WHERE NOT EXISTS (SELECT 1 FROM personal p WHERE p.user_id = u.user_id AND p.movie_id = c.movie_id)),
    scored AS (SELECT p.user_id, p.movie_id, p.title, {_DOT} AS prediction FROM pairs p
        JOIN user_factors u ON p.user_id = u.user_id JOIN movie_factors m ON p.movie_id = m.movie_id),
    ranked AS (SELECT user_id, CAST(row_number() OVER (PARTITION BY user_id
        ORDER BY prediction DESC, movie_id) AS INTEGER) AS rank, movie_id, title, prediction FROM scored)
    SELECT user_id, rank, movie_id, title, prediction FROM ranked WHERE rank <= 50"""
RECOMMEND_ALL_USERS_FIXED_SQL = with_ctes(VALID_RATINGS_CTE, CATALOG_CTE) + f""",
    users AS (SELECT DISTINCT r.user_id FROM ratings r JOIN user_factors u ON r.user_id = u.user_id),
    rated AS (SELECT DISTINCT user_id, movie_id FROM ratings),
    pairs AS (SELECT us.user_id, c.movie_id FROM users us, catalog c
        WHERE NOT EXISTS (SELECT 1 FROM rated r WHERE r.user_id = us.user_id AND r.movie_id = c.movie_id)),
    scored AS (SELECT p.user_id, p.movie_id, {_DOT} AS prediction FROM pairs p
        JOIN user_factors u ON p.user_id = u.user_id JOIN movie_factors m ON p.movie_id = m.movie_id),
    ranked AS (SELECT user_id, CAST(row_number() OVER (PARTITION BY user_id
        ORDER BY prediction DESC, movie_id) AS INTEGER) AS rank, movie_id, prediction FROM scored)
    SELECT user_id, rank, movie_id, prediction FROM ranked WHERE rank <= 50"""
SIMILAR_MOVIES_FIXED_SQL = with_ctes(CATALOG_CTE) + """,
    v AS (SELECT c.movie_id, c.title, CAST(m.features AS DOUBLE[]) AS f FROM catalog c JOIN movie_factors m ON c.movie_id = m.movie_id),
    sized AS (SELECT *, sqrt(list_dot_product(f, f)) AS length FROM v),
    usable AS (SELECT * FROM sized WHERE length > 0 AND isfinite(length)),
    scored AS (SELECT a.movie_id, b.movie_id AS similar_movie_id, b.title AS similar_title,
        list_dot_product(a.f, b.f) / (a.length * b.length) AS similarity FROM usable a JOIN usable b ON a.movie_id <> b.movie_id),
    ranked AS (SELECT movie_id, CAST(row_number() OVER (PARTITION BY movie_id
        ORDER BY similarity DESC, similar_movie_id) AS INTEGER) AS rank, similar_movie_id, similar_title, similarity FROM scored)
    SELECT movie_id, rank, similar_movie_id, similar_title, similarity FROM ranked WHERE rank <= 50"""
USER_VALIDATION_ERROR_FIXED_SQL = _R + f""" SELECT l.user_id, count(*) AS n_scored,
    sqrt(avg((l.rating - {_DOT}) * (l.rating - {_DOT}))) AS rmse
    FROM labelled l JOIN user_factors u ON l.user_id = u.user_id JOIN movie_factors m ON l.movie_id = m.movie_id
    WHERE l.split = 'validation' GROUP BY l.user_id"""
RECOMMENDATION_COVERAGE_FIXED_SQL = RECOMMEND_ALL_USERS_FIXED_SQL.replace(
    "SELECT user_id, rank, movie_id, prediction FROM ranked WHERE rank <= 50",
    """SELECT (SELECT count(*) FROM catalog c JOIN movie_factors m ON c.movie_id = m.movie_id) AS n_candidates,
        count(DISTINCT movie_id) AS n_recommended,
        count(DISTINCT movie_id) / (SELECT count(*) FROM catalog c JOIN movie_factors m ON c.movie_id = m.movie_id)
            AS coverage,
        count(DISTINCT user_id) AS n_users
    FROM ranked WHERE rank <= 50""")
