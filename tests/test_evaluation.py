"""Backtest, ranking quality, cold-start places and folded-in users against plain recomputation."""

from collections import defaultdict

import numpy as np
import pytest
from recspark.operators.factors import train_als
from recspark.operators.ranking import ranking_measures
from recspark.plans import inputs, saved_model
from recspark.sources.tables import read_table
from tests.helpers import data_dir

RATINGS = "user_id int, movie_id int, rating double, ts bigint"


def test_ranking_measures(spark):
    lists = spark.createDataFrame([(1, 10, 1), (1, 11, 2), (1, 12, 4), (2, 10, 1), (4, 10, 1)], "user_id int, movie_id int, rank int")
    liked = spark.createDataFrame([(1, 11), (1, 12), (1, 13), (2, 99), (3, 10)], "user_id int, movie_id int")
    assert tuple(ranking_measures(lists, liked).first()) == (3, pytest.approx(1 / 3), pytest.approx(2 / 9), pytest.approx(1 / 6))
    assert tuple(ranking_measures(lists, liked.where("false")).first()) == (0, None, None, None)


def test_folded_in_users_match_least_squares(spark):
    base = data_dir("sf0.01")
    got = defaultdict(list)
    for r in saved_model.recommend_folded_in_users(spark, base, k=20).orderBy("user_id", "rank").collect():
        got[r.user_id].append(r)
    vectors = {r.movie_id: np.array(r.features, float) for r in read_table(spark, base, "movie_factors").collect()}
    catalog = {r.movie_id for r in inputs.catalog(spark, base).collect()}
    answers = defaultdict(list)
    for r in inputs.personal(spark, base).collect():
        answers[r.user_id].append((r.movie_id, r.rating))
    served = {u for u, own in answers.items() if any(m in vectors for m, _ in own)}
    assert served and set(got) == served
    for user in served:
        own = [(vectors[m], r) for m, r in answers[user] if m in vectors]
        x = np.linalg.solve(sum(np.outer(y, y) for y, _ in own) + 0.5 * len(own) * np.eye(8), sum(r * y for y, r in own))
        scores = {m: float(x @ vectors[m]) for m in catalog & set(vectors) - {m for m, _ in answers[user]}}
        assert [r.prediction for r in got[user]] == pytest.approx(sorted(scores.values(), reverse=True)[:20], abs=1e-9)
        assert all(r.prediction == pytest.approx(scores[r.movie_id], abs=1e-9) for r in got[user])


def test_long_trainings_keep_no_more_exchanges_than_short_ones(spark):
    rows = spark.range(2000).selectExpr("cast(id % 97 as int) user_id", "cast(id % 31 as int) movie_id", "double(id % 5) rating")

    def exchanges(iterations):
        users = train_als(rows, rank=2, max_iter=iterations, blocks=2).fitted.userFactors
        return users._jdf.queryExecution().toRdd().toDebugString().count("ShuffledRDD")

    assert exchanges(8) == exchanges(2)
