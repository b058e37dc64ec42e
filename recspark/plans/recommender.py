"""The whole recommender as one job.

Parse the catalogue and rating logs (bad lines quarantined), report counts,
offer popular titles to new users, turn their answers into personal
ratings, check that they really are new, split the ratings by the last digit
of the timestamp with every personal rating added to all three splits,
train ALS, report validation RMSE, and write each new user's best unrated
catalogue movies as a table.  Every report is written next to the
recommendations so a run can be audited afterwards.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recspark.operators import factors, recommend
from recspark.operators.catalog import attach_titles, unique_titles
from recspark.operators.onboarding import onboarding_movies
from recspark.operators.splits import add_personal, split_ratings, split_sizes
from recspark.operators.votes import rating_stats
from recspark.plans import inputs
from recspark.session import scratch_path
from recspark.sources.answers import personal_ratings
from recspark.sources.catalog import classify_movie_lines
from recspark.sources.ratings import classify_rating_lines
from recspark.sources.tables import read_table

log = logging.getLogger(__name__)


class ExistingUserError(ValueError):
    """An answering user already has ratings, so would not be a new user."""


@dataclass
class RunReport:
    stats: dict
    offered: list
    split_sizes: dict
    validation: dict
    recommendations: DataFrame


def run_recommender(rating_lines: DataFrame, movie_lines: DataFrame, answers: DataFrame,
                    out_dir: str, preset: str = "default", k: int = 50,
                    blocks: int | None = None) -> RunReport:
    spark = rating_lines.sparkSession
    # Parse once and keep a compact typed copy: the raw text and file are
    # kept only for bad lines, which the quarantine needs.
    bad = ~F.col("valid")
    rating_rows = classify_rating_lines(rating_lines).select(
        "user_id", "movie_id", "rating", "ts", "valid",
        F.when(bad, F.col("line")).alias("line"), F.when(bad, F.col("file")).alias("file"),
    ).persist(StorageLevel.MEMORY_AND_DISK)
    (rating_rows.where(bad).select("line", "file")
     .write.mode("overwrite").parquet(f"{out_dir}/bad_rating_lines"))
    movie_rows = classify_movie_lines(movie_lines)
    (movie_rows.where(~F.col("valid")).select("line")
     .write.mode("overwrite").parquet(f"{out_dir}/bad_movie_lines"))
    ratings = rating_rows.where("valid").select("user_id", "movie_id", "rating", "ts")
    catalog = unique_titles(movie_rows.where("valid").select("movie_id", "title"))
    catalog.write.mode("overwrite").parquet(f"{out_dir}/catalog")
    catalog = spark.read.parquet(f"{out_dir}/catalog")

    stats = rating_stats(ratings).first().asDict()
    log.info("ratings %(n_ratings)s from %(n_users)s users on %(n_movies)s movies", stats)

    offered = onboarding_movies(ratings, catalog)
    offered.write.mode("overwrite").parquet(f"{out_dir}/offered")
    offered = spark.read.parquet(f"{out_dir}/offered")
    personal = personal_ratings(answers, offered)

    answer_users = answers.select(F.col("user_id").cast("bigint").alias("uid")).distinct()
    clash = answer_users.join(ratings.select(F.col("user_id").cast("bigint").alias("uid")),
                              "uid", "left_semi").limit(5).collect()
    if clash:
        raise ExistingUserError(
            f"answer users already rated movies: {[r['uid'] for r in clash]}")

    splits = add_personal(split_ratings(ratings), personal, "all").persist(StorageLevel.MEMORY_AND_DISK)
    sizes = {r["split"]: r["n_rows"] for r in split_sizes(splits).collect()}
    log.info("split sizes %s", sizes)

    p = factors.PRESETS[preset]
    train = splits.where(F.col("split") == "train").select("user_id", "movie_id", "rating")
    model = factors.train_als(train, p["rank"], p["max_iter"], p["reg"], seed=42,
                              blocks=blocks or factors.blocks_for(preset, sizes["train"]))
    validation = factors.evaluate(model, splits.where(F.col("split") == "validation")).first().asDict()
    log.info("validation %s", validation)
    spark.createDataFrame([(stats["n_ratings"], stats["n_users"], stats["n_movies"],
                            sizes.get("train", 0), sizes.get("validation", 0), sizes.get("test", 0),
                            validation["rmse"], validation["n_scored"], validation["n_dropped"])],
                          "n_ratings long, n_users long, n_movies long, n_train long, "
                          "n_validation long, n_test long, validation_rmse double, "
                          "n_scored long, n_dropped long").coalesce(1) \
        .write.mode("overwrite").parquet(f"{out_dir}/report")

    users = (personal.groupBy("user_id").agg(F.collect_set("movie_id").alias("rated"))
             .join(model.user_vectors("features"), "user_id"))
    movies = model.movie_vectors("features").join(catalog.select("movie_id"), "movie_id")
    recs = recommend.top_k_unrated(users, movies, k, model.rank)
    (attach_titles(recs, catalog).select("user_id", "rank", "movie_id", "title", "prediction")
     .write.mode("overwrite").parquet(f"{out_dir}/recommendations"))
    splits.unpersist()
    rating_rows.unpersist()
    return RunReport(stats, [r.asDict() for r in offered.collect()], sizes, validation,
                     spark.read.parquet(f"{out_dir}/recommendations"))


def recommender_run(spark: SparkSession, base: str) -> DataFrame:
    out = scratch_path(spark, "recommender_run")
    return run_recommender(inputs.rating_lines(spark, base), inputs.movie_lines(spark, base),
                           read_table(spark, base, "answers"), out, "default").recommendations


def recommender_run_alternate(spark: SparkSession, base: str) -> DataFrame:
    out = scratch_path(spark, "recommender_run_alternate")
    return run_recommender(inputs.rating_lines(spark, base), inputs.movie_lines(spark, base),
                           read_table(spark, base, "answers"), out, "alternate").recommendations
