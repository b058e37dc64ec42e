"""Jobs that train ALS on the training split and use the fresh model.

Training rows are the 'train' split of the valid ratings plus every
personal rating of new users.  Repeated rows are separate observations.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recspark.operators import factors, recommend
from recspark.operators.catalog import attach_titles
from recspark.operators.onboarding import onboarding_movies
from recspark.operators.splits import add_personal, materialize
from recspark.plans import inputs
from recspark.plans.saved_model import catalog_vectors
from recspark.sources.answers import personal_ratings


class Prepared:
    """Parsed ratings, personal ratings and training rows, each computed once.

    The labelled ratings and the training rows are materialized because every
    trained job reads them several times (offer, training, evaluation).
    """

    def __init__(self, spark: SparkSession, base: str):
        self.labelled = materialize(inputs.labelled(spark, base))
        self.catalog = inputs.catalog(spark, base)
        offered = onboarding_movies(self.labelled, self.catalog)
        self.personal = personal_ratings(inputs.answers(spark, base), offered)
        self.train = materialize(add_personal(self.labelled, self.personal, "all")
                                 .where(F.col("split") == "train")
                                 .select("user_id", "movie_id", "rating"))

    @cached_property
    def n_train(self) -> int:
        return self.train.count()

    def heldout(self, split: str) -> DataFrame:
        return self.labelled.where(F.col("split") == split)


def training_rows(spark: SparkSession, base: str) -> DataFrame:
    """'train' rows of the labelled ratings plus every personal rating."""
    return Prepared(spark, base).train


def fit(prep: Prepared, preset: str = "default", blocks: int | None = None) -> factors.FactorModel:
    p = factors.PRESETS[preset]
    return factors.train_als(prep.train, p["rank"], p["max_iter"], p["reg"], seed=42,
                             blocks=blocks or factors.blocks_for(preset, prep.n_train))


def train_preset(spark: SparkSession, base: str, preset: str = "default",
                 blocks: int | None = None) -> tuple[factors.FactorModel, DataFrame]:
    """Train one preset; returns the model and its training rows."""
    prep = Prepared(spark, base)
    return fit(prep, preset, blocks), prep.train


def train_als_default(spark: SparkSession, base: str) -> DataFrame:
    return fit(Prepared(spark, base), "default").sides()


def train_als_alternate(spark: SparkSession, base: str) -> DataFrame:
    return fit(Prepared(spark, base), "alternate").sides()


def _heldout(spark: SparkSession, base: str, split: str, preset: str = "default") -> DataFrame:
    prep = Prepared(spark, base)
    model = fit(prep, preset)
    mean = factors.mean_rating(prep.train)
    return factors.evaluate(model, prep.heldout(split), baseline=mean).select(
        "rmse", "baseline_rmse", "n_scored", "n_dropped")


def validation_rmse_trained(spark: SparkSession, base: str) -> DataFrame:
    return _heldout(spark, base, "validation")


def test_rmse_trained(spark: SparkSession, base: str) -> DataFrame:
    return _heldout(spark, base, "test")


def recommend_new_users_trained(spark: SparkSession, base: str, k: int = 50,
                                preset: str = "default") -> DataFrame:
    prep = Prepared(spark, base)
    model = fit(prep, preset)
    users = (prep.personal.groupBy("user_id").agg(F.collect_set("movie_id").alias("rated"))
             .join(model.user_vectors("features"), "user_id"))
    recs = recommend.top_k_unrated(users, catalog_vectors(prep.catalog, model), k, model.rank)
    return attach_titles(recs, prep.catalog).select("user_id", "rank", "movie_id", "title", "prediction")


def recommend_new_users_alternate(spark: SparkSession, base: str) -> DataFrame:
    """Each new user's 50 best unrated movies under the alternate preset."""
    return recommend_new_users_trained(spark, base, preset="alternate")


def recommend_all_users_trained(spark: SparkSession, base: str, k: int = 50) -> DataFrame:
    prep = Prepared(spark, base)
    model = fit(prep, "default")
    users = recommend.rated_sets(prep.labelled).join(model.user_vectors("features"), "user_id")
    return recommend.top_k_unrated(users, catalog_vectors(prep.catalog, model), k, model.rank)


def compare_presets(spark: SparkSession, base: str) -> DataFrame:
    """Both presets trained on the same rows, with validation and test RMSE; one is chosen."""
    prep = Prepared(spark, base)
    results = []
    for name in ("default", "alternate"):
        p = factors.PRESETS[name]
        model = fit(prep, name)
        val = factors.evaluate(model, prep.heldout("validation")).first()
        test = factors.evaluate(model, prep.heldout("test")).first()
        results.append((name, p["rank"], p["max_iter"], float(p["reg"]), val["rmse"], test["rmse"],
                        val["n_scored"]))
    best = min(range(len(results)),
               key=lambda i: (float("inf") if results[i][4] is None else results[i][4], i))
    out = [r + (i == best,) for i, r in enumerate(results)]
    schema = ("preset string, rank int, iterations int, reg double, validation_rmse double, "
              "test_rmse double, n_scored_validation bigint, chosen boolean")
    return spark.createDataFrame(out, schema)
