"""Factor models: scoring, held-out error, ALS training and least-squares steps.

A model is two frames `(id int, features array<float|double>)`, one for
users and one for movies, plus its rank.  Saved and freshly trained models
share the same scoring path: two equi-joins and an unrolled dot product in
double, so scoring stays in generated code and never leaves the JVM.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from recspark.functions.vectors import dot
from recspark.session import ensure_checkpoint_dir

# Hyperparameters of the two model presets: rank, iterations, regularisation, and
# the least number of blocks that users and movies are each dealt into.
PRESETS = {
    "default": {"rank": 8, "max_iter": 20, "reg": 0.5, "blocks": 4},
    "alternate": {"rank": 12, "max_iter": 10, "reg": 0.1, "blocks": 20},
}
# Training ratings per block from which the preset's blocks are too few, and those that a block holds on average at most.
USUAL_PER_BLOCK, MOST_PER_BLOCK = 2_000_000, 9_000_000
# Blocks come in such groups, which many numbers of cores share out evenly.
BLOCKS_AT_ONCE = 12


def blocks_for(preset: str, n_ratings: int) -> int:
    """The preset's blocks, or more for so many ratings: a block stays bounded and all cores find work.

    Not more than that, since every block of users exchanges vectors with every block of movies in each
    iteration, and a vector travels once to each block that needs it.
    """
    least = PRESETS[preset]["blocks"]
    if n_ratings <= least * USUAL_PER_BLOCK:
        return least
    return max(least, BLOCKS_AT_ONCE * -(-n_ratings // (BLOCKS_AT_ONCE * MOST_PER_BLOCK)))


@dataclass
class FactorModel:
    users: DataFrame   # id int, features array
    movies: DataFrame  # id int, features array
    rank: int
    fitted: object = None  # the pyspark.ml ALSModel when trained here

    @classmethod
    def from_saved(cls, user_factors: DataFrame, movie_factors: DataFrame, rank: int = 8):
        """Wrap saved vectors `(user_id, features)` and `(movie_id, features)`."""
        return cls(user_factors.select(F.col("user_id").cast("int").alias("id"), "features"),
                   movie_factors.select(F.col("movie_id").cast("int").alias("id"), "features"),
                   rank)

    def user_vectors(self, name: str = "user_features") -> DataFrame:
        return self.users.select(F.col("id").alias("user_id"), F.col("features").alias(name))

    def movie_vectors(self, name: str = "movie_features") -> DataFrame:
        return self.movies.select(F.col("id").alias("movie_id"), F.col("features").alias(name))

    def sides(self) -> DataFrame:
        """`side, id, features`: user rows then movie rows, as one frame."""
        return (self.users.select(F.lit("user").alias("side"), "id", "features")
                .unionByName(self.movies.select(F.lit("movie").alias("side"), "id", "features")))


def predict(model: FactorModel, rows: DataFrame) -> DataFrame:
    """Add `prediction` to rows that have both vectors; others are dropped.

    Rows carry their own columns (for example `rating`), so scoring needs
    no second join back to the actuals.
    """
    scored = (rows.join(model.user_vectors(), "user_id")
              .join(model.movie_vectors(), "movie_id"))
    return (scored.withColumn("prediction", dot("user_features", "movie_features", model.rank))
            .select(*rows.columns, "prediction"))


def join_actuals(rows: DataFrame, predictions: DataFrame) -> DataFrame:
    """Inner join of actual ratings with predictions on (user_id, movie_id).

    Repeated pairs on both sides multiply, as a pair join does; predict()
    avoids this join by carrying the rating through scoring.
    """
    return rows.join(predictions.select("user_id", "movie_id", "prediction"),
                     ["user_id", "movie_id"], "inner")


def evaluate(model: FactorModel, rows: DataFrame, baseline: float | None = None,
             duplicates: str = "once") -> DataFrame:
    """One row `rmse, n_scored, n_dropped` (and `baseline_rmse` if a constant is given).

    Each row counts once; rows whose user or movie has no vector are
    dropped and counted.  RMSE is NULL when nothing is scored.  With
    ``duplicates="join"`` the error is counted as a pair join counts it
    (`rmse, n_joined`, see rmse_pairs_joined).
    """
    if duplicates == "join":
        return rmse_pairs_joined(predict(model, rows))
    joined = (rows.join(model.user_vectors(), "user_id", "left")
              .join(model.movie_vectors(), "movie_id", "left"))
    scored = F.col("user_features").isNotNull() & F.col("movie_features").isNotNull()
    err = F.col("rating") - dot("user_features", "movie_features", model.rank)
    aggs = [F.sqrt(F.avg(F.when(scored, err * err))).alias("rmse")]
    if baseline is not None:
        base_err = F.col("rating") - F.lit(float(baseline))
        aggs.append(F.sqrt(F.avg(F.when(scored, base_err * base_err))).alias("baseline_rmse"))
    aggs += [F.count_if(scored).alias("n_scored"), F.count_if(~scored).alias("n_dropped")]
    return joined.agg(*aggs)


def rmse(scored: DataFrame) -> DataFrame:
    """One row `rmse, n_scored` over rows with `rating` and `prediction`."""
    err = F.col("rating") - F.col("prediction")
    return scored.agg(F.sqrt(F.avg(err * err)).alias("rmse"), F.count(F.lit(1)).alias("n_scored"))


def rmse_pairs_joined(scored: DataFrame) -> DataFrame:
    """RMSE as a self-matching join on (user, movie) would count it.

    A pair with k scored rows contributes each row's squared error k times;
    `n_joined` is the sum of k squared.  Computed with one grouping on the
    pair instead of materialising the k-squared joined rows.
    """
    err = F.col("rating") - F.col("prediction")
    per_pair = scored.groupBy("user_id", "movie_id").agg(
        F.count(F.lit(1)).alias("k"), F.sum(err * err).alias("sq"))
    return per_pair.agg(
        F.sqrt(F.sum(F.col("k") * F.col("sq")) / F.sum(F.col("k") * F.col("k"))).alias("rmse"),
        F.coalesce(F.sum(F.col("k") * F.col("k")), F.lit(0)).cast("bigint").alias("n_joined"))


def mean_rating(rows: DataFrame) -> float | None:
    """The mean `rating` of the rows, as a driver-side scalar."""
    return rows.agg(F.avg("rating")).first()[0]


def train_als(train: DataFrame, rank: int = 8, max_iter: int = 20, reg: float = 0.5,
              seed: int = 42, blocks: int = 4) -> FactorModel:
    """Explicit-feedback ALS with count-scaled regularisation and no bias terms.

    Repeated (user, movie) rows are separate observations.  Factors are
    exchanged block to block.  The start values depend on ``blocks``, so the
    same seed and blocks give the same model on any cluster; raise it with the
    data (see ``blocks_for``), so that one block's ratings fit in a task.  The
    movies' factors, the smaller side, are checkpointed to the shared checkpoint
    folder in every iteration: a lost executor never replays the whole
    factorisation, and Spark drops the exchanged factors of past iterations.
    """
    from pyspark.ml.recommendation import ALS

    spark = train.sparkSession
    ensure_checkpoint_dir(spark)
    als = ALS(rank=rank, maxIter=max_iter, regParam=reg, seed=seed,
              userCol="user_id", itemCol="movie_id", ratingCol="rating",
              implicitPrefs=False, nonnegative=False, coldStartStrategy="drop",
              numUserBlocks=blocks, numItemBlocks=blocks, checkpointInterval=1,
              intermediateStorageLevel="MEMORY_AND_DISK", finalStorageLevel="MEMORY_AND_DISK")
    fitted = als.fit(train.select(F.col("user_id").cast("int"), F.col("movie_id").cast("int"),
                                  F.col("rating").cast("float")))
    return FactorModel(fitted.userFactors, fitted.itemFactors, rank, fitted)


def _triangle(rank: int) -> list[tuple[int, int]]:
    return [(i, j) for i in range(rank) for j in range(i, rank)]


def normal_equations(obs: DataFrame, key: str, other: str, rank: int) -> DataFrame:
    """Per ``key``: the sums of v v^T (upper triangle), of rating * v, and the count.

    ``obs`` holds `key, rating, <other>` where ``other`` is the fixed side's
    vector.  All sums are plain aggregates, combined map-side, so a key
    holding a large share of the rows is reduced before the shuffle.
    """
    v = [F.get(F.col(other), i).cast("double") for i in range(rank)]
    aggs = [F.sum(v[i] * v[j]).alias(f"a_{i}_{j}") for i, j in _triangle(rank)]
    aggs += [F.sum(F.col("rating") * v[i]).alias(f"b_{i}") for i in range(rank)]
    aggs.append(F.count(F.lit(1)).alias("n"))
    return obs.groupBy(key).agg(*aggs)


def _solver(key: str, rank: int, reg: float):
    tri = _triangle(rank)

    def solve(batches):
        for pdf in batches:
            if pdf.empty:
                continue
            m = len(pdf)
            a = np.zeros((m, rank, rank))
            for i, j in tri:
                col = pdf[f"a_{i}_{j}"].to_numpy(dtype=float)
                a[:, i, j] = col
                a[:, j, i] = col
            n = pdf["n"].to_numpy(dtype=float)
            a += (reg * n)[:, None, None] * np.eye(rank)[None, :, :]
            b = np.stack([pdf[f"b_{i}"].to_numpy(dtype=float) for i in range(rank)], axis=1)
            x = np.linalg.solve(a, b[:, :, None])[:, :, 0]
            yield pd.DataFrame({key: pdf[key].to_numpy(), "features": list(x)})

    return solve


def solve_side(obs: DataFrame, key: str, other: str, rank: int, reg: float) -> DataFrame:
    """`key, features array<double>` solving (sum v v^T + reg n I) x = sum rating v.

    The aggregation runs in Spark; only the small per-key systems reach
    Python, in Arrow batches, where they are solved together with numpy.
    """
    sums = normal_equations(obs, key, other, rank)
    schema = T.StructType([T.StructField(key, T.IntegerType()),
                           T.StructField("features", T.ArrayType(T.DoubleType()))])
    return sums.mapInPandas(_solver(key, rank, reg), schema)


def als_half_step(train: DataFrame, movie_vectors: DataFrame, rank: int = 8,
                  reg: float = 0.5) -> DataFrame:
    """Each user's regularised least-squares vector given fixed movie vectors.

    ``movie_vectors`` is `(movie_id, features)`; observations whose movie
    has no vector are ignored, and users without observations get no row.
    """
    obs = train.join(movie_vectors.select(F.col("movie_id").cast("int"),
                                          F.col("features").alias("v")), "movie_id")
    return solve_side(obs, "user_id", "v", rank, reg)


def als_refine(train: DataFrame, start: FactorModel, rounds: int = 5, reg: float = 0.5,
               checkpoint: bool = True) -> FactorModel:
    """Continue a model with ``rounds`` of alternating least squares.

    Observations are training rows whose user and movie both have starting
    vectors.  Each round solves every observed movie from the user vectors,
    then every observed user from the new movie vectors.  Each half step is
    checkpointed to the shared folder so lineage stays one step long.
    """
    users = start.user_vectors("v").withColumnRenamed("v", "features")
    movies = start.movie_vectors("v").withColumnRenamed("v", "features")
    obs = (train.select("user_id", "movie_id", "rating")
           .join(users.select("user_id"), "user_id")
           .join(movies.select("movie_id"), "movie_id"))
    if checkpoint:
        ensure_checkpoint_dir(train.sparkSession)
        obs = obs.checkpoint()
    for _ in range(rounds):
        m_obs = obs.join(users.withColumnRenamed("features", "v"), "user_id")
        movies = solve_side(m_obs, "movie_id", "v", start.rank, reg)
        if checkpoint:
            movies = movies.checkpoint()
        u_obs = obs.join(movies.withColumnRenamed("features", "v"), "movie_id")
        users = solve_side(u_obs, "user_id", "v", start.rank, reg)
        if checkpoint:
            users = users.checkpoint()
    return FactorModel(users.withColumnRenamed("user_id", "id"),
                       movies.withColumnRenamed("movie_id", "id"), start.rank)
