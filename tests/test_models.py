"""Factor-model jobs checked against direct numpy computations on the same rows."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from recspark.operators import factors
from recspark.plans import inputs, saved_model, trained
from tests.helpers import data_dir


def _normal_solution(obs, vectors, reg, rank):
    """Per key: solve (sum v v^T + reg n I) x = sum r v with numpy."""
    out = {}
    for key, group in obs.groupby("key"):
        v = np.stack([vectors[m] for m in group["other"]])
        a = v.T @ v + reg * len(group) * np.eye(rank)
        b = v.T @ group["rating"].to_numpy()
        out[key] = np.linalg.solve(a, b)
    return out


@pytest.fixture(scope="module")
def small(spark):
    return data_dir("sf0.001")


def test_half_step_matches_numpy(spark, small):
    train = inputs.labelled(spark, small).where(F.col("split") == "train").toPandas()
    movies = {r.movie_id: np.asarray(r.features, dtype=float)
              for r in spark.read.parquet(f"{small}/movie_factors.parquet").collect()}
    obs = train[train["movie_id"].isin(list(movies))].rename(columns={"user_id": "key", "movie_id": "other"})
    want = _normal_solution(obs, movies, 0.5, 8)
    got = {r.user_id: np.asarray(r.features) for r in saved_model.als_user_half_step(spark, small).collect()}
    assert set(got) == set(want)
    for k in want:
        np.testing.assert_allclose(got[k], want[k], rtol=1e-9, atol=1e-9)


def test_refine_matches_numpy(spark, small):
    train = inputs.labelled(spark, small).where(F.col("split") == "train").toPandas()
    users = {r.user_id: np.asarray(r.features, dtype=float)
             for r in spark.read.parquet(f"{small}/user_factors.parquet").collect()}
    movies = {r.movie_id: np.asarray(r.features, dtype=float)
              for r in spark.read.parquet(f"{small}/movie_factors.parquet").collect()}
    obs = train[train["user_id"].isin(list(users)) & train["movie_id"].isin(list(movies))]
    for _ in range(2):
        movies = _normal_solution(obs.rename(columns={"movie_id": "key", "user_id": "other"}), users, 0.5, 8)
        users = _normal_solution(obs.rename(columns={"user_id": "key", "movie_id": "other"}), movies, 0.5, 8)
    model = factors.als_refine(inputs.labelled(spark, small).where(F.col("split") == "train"),
                               saved_model.saved_model(spark, small), rounds=2, reg=0.5)
    got = {(r.side, r.id): np.asarray(r.features) for r in model.sides().collect()}
    assert {k for s, k in got if s == "user"} == set(users)
    assert {k for s, k in got if s == "movie"} == set(movies)
    for k, v in users.items():
        np.testing.assert_allclose(got[("user", k)], v, rtol=1e-7, atol=1e-9)


@pytest.fixture(scope="module")
def default_model(spark, small):
    return trained.train_preset(spark, small, "default")


def test_trained_users_solve_their_equations(default_model):
    model, rows = default_model
    train = rows.toPandas()
    movies = {r.id: np.asarray(r.features, dtype=float) for r in model.movies.collect()}
    users = {r.id: np.asarray(r.features, dtype=float) for r in model.users.collect()}
    assert set(users) == set(train["user_id"]) and set(movies) == set(train["movie_id"])
    assert all(len(v) == 8 and np.all(np.isfinite(v)) for v in users.values())
    want = _normal_solution(train.rename(columns={"user_id": "key", "movie_id": "other"}), movies, 0.5, 8)
    for k, v in want.items():
        assert np.linalg.norm(users[k] - v) <= 1e-4 * max(1.0, np.linalg.norm(v))


def test_trained_rmse_matches_vectors(spark, small, default_model):
    model, rows = default_model
    held = inputs.labelled(spark, small).where(F.col("split") == "validation").toPandas()
    users = {r.id: np.asarray(r.features, dtype=float) for r in model.users.collect()}
    movies = {r.id: np.asarray(r.features, dtype=float) for r in model.movies.collect()}
    keep = held["user_id"].isin(list(users)) & held["movie_id"].isin(list(movies))
    pred = np.array([users[u] @ movies[m] for u, m in zip(held["user_id"][keep], held["movie_id"][keep])])
    want = np.sqrt(np.mean((held["rating"][keep].to_numpy() - pred) ** 2))
    got = factors.evaluate(model, inputs.labelled(spark, small).where(F.col("split") == "validation")).first()
    assert got.rmse == pytest.approx(want, rel=1e-6)
    assert got.n_scored == keep.sum() and got.n_dropped == (~keep).sum()


def test_trained_recommendations_obey_their_laws(spark, small, default_model):
    model, _ = default_model
    recs = trained.recommend_new_users_trained(spark, small).toPandas()
    personal = inputs.personal(spark, small).toPandas()
    catalog = set(inputs.catalog(spark, small).toPandas()["movie_id"])
    assert set(recs["user_id"]) == set(personal["user_id"])
    rated = set(zip(personal["user_id"], personal["movie_id"]))
    assert not any((u, m) in rated for u, m in zip(recs["user_id"], recs["movie_id"]))
    assert set(recs["movie_id"]) <= catalog
    for _, g in recs.groupby("user_id"):
        g = g.sort_values("rank")
        assert len(g) <= 50 and list(g["rank"]) == list(range(1, len(g) + 1))
        assert np.all(np.diff(g["prediction"].to_numpy()) <= 1e-12)


def test_alternate_preset_is_chosen_and_beats_the_mean(spark):
    base = data_dir("sf0.01")
    rows = {r.preset: r for r in trained.compare_presets(spark, base).collect()}
    assert rows["alternate"].chosen and not rows["default"].chosen
    rows_train = trained.training_rows(spark, base)
    mean = factors.mean_rating(rows_train)
    held = inputs.labelled(spark, base).where(F.col("split") == "validation")
    model, _ = trained.train_preset(spark, base, "alternate")
    base_rmse = factors.evaluate(model, held, baseline=mean).first().baseline_rmse
    assert rows["alternate"].validation_rmse < 0.9 * base_rmse


def test_all_user_recommendations_beat_every_unlisted_candidate(spark, small):
    model, _ = trained.train_preset(spark, small, "default")
    users = {r.id: np.asarray(r.features, dtype=float) for r in model.users.collect()}
    movies = {r.id: np.asarray(r.features, dtype=float) for r in model.movies.collect()}
    catalog = set(inputs.catalog(spark, small).toPandas()["movie_id"])
    ratings = inputs.ratings(spark, small).toPandas()
    rated = ratings.groupby("user_id")["movie_id"].apply(set).to_dict()
    recs = trained.recommend_all_users_trained(spark, small).toPandas()
    assert set(recs["user_id"]) == {u for u in rated if u in users}
    for user, g in recs.groupby("user_id"):
        cands = {m for m in catalog if m in movies and m not in rated[user]}
        listed = set(g["movie_id"])
        assert listed <= cands and len(g) == min(50, len(cands))
        scores = {m: users[user] @ movies[m] for m in cands}
        worst_listed = min(scores[m] for m in listed)
        best_unlisted = max((scores[m] for m in cands - listed), default=-np.inf)
        assert worst_listed >= best_unlisted - 1e-6 * max(1.0, abs(best_unlisted))
        np.testing.assert_allclose(g.sort_values("rank")["prediction"],
                                   [scores[m] for m in g.sort_values("rank")["movie_id"]], rtol=1e-6)


def test_training_learns_planted_ratings(spark):
    """On a planted rank-2 pattern both presets must learn far more than the mean.

    The strongly regularised default preset stays below 0.9; the lightly
    regularised alternate gets below half the error of predicting the mean.
    """
    # Same rows as the real log, ratings replaced by a made-up rank-2 pattern from 1 to 5.
    labelled = inputs.labelled(spark, data_dir("sf0.01")).withColumn(
        "rating", (3 + (F.col("user_id") % 3 - 1) * (F.col("movie_id") % 5 - 2)).cast("double")).persist()
    train = labelled.where(F.col("split") == "train").select("user_id", "movie_id", "rating").persist()
    held = labelled.where(F.col("split") == "validation")
    mean = factors.mean_rating(train)
    for preset in ("default", "alternate"):
        p = factors.PRESETS[preset]
        model = factors.train_als(train, p["rank"], p["max_iter"], p["reg"], seed=42)
        r = factors.evaluate(model, held, baseline=mean).first()
        assert r.rmse < r.baseline_rmse
        if preset == "default":
            assert r.rmse < 0.9
        else:
            assert r.rmse < 0.5 * r.baseline_rmse


def test_blocks_grow_with_the_ratings():
    assert [factors.blocks_for("default", n) for n in (0, 8_000_000, 8_000_001, 200_000_000)] == [4, 4, 12, 24]
    assert factors.blocks_for("alternate", 8_000_001) == 20


def test_many_ratings_need_few_blocks_of_bounded_size():
    for n in (8_000_001, 36_000_000, 216_000_000, 2_000_000_000):
        blocks = factors.blocks_for("default", n)
        # Vectors travel between every two blocks, so blocks are no more than what fits in a task asks for.
        assert n / blocks <= 9_000_000 and blocks % 12 == 0 and (blocks - 12) * 9_000_000 < n
