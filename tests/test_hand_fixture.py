"""The recommender's pieces on a hand-sized fixture with values worked out by hand."""

import math

import pytest
from pyspark.sql import functions as F

from recspark.operators import factors, recommend
from recspark.operators.catalog import attach_titles, unique_titles
from recspark.operators.splits import add_personal, split_ratings, split_sizes
from recspark.operators.votes import rating_stats, top_voted
from recspark.sources.catalog import parse_movie_lines
from recspark.sources.ratings import parse_rating_lines
from tests.test_parsing import MOVIES

# A hand-sized rating log made up for the tests; the expected values below are worked out by hand.
RATINGS = [
    "1::1::5::1000000000", "1::2::3::1000000001", "1::3::4::1000000006", "2::1::4::1000000002",
    "2::3::2::1000000005", "2::4::1::1000000008", "3::1::3::1000000007", "3::2::4.5::1000000003",
    "3::4::2::1000000004", "4::1::2::1000000016", "4::5::5::1000000009", "3::1::1::1000000017",
]


@pytest.fixture(scope="module")
def fixture(spark):
    ratings = parse_rating_lines(spark.createDataFrame([(x, "f") for x in RATINGS], "line string, file string"), keep=())
    catalog = unique_titles(parse_movie_lines(spark.createDataFrame([(x,) for x in MOVIES], "line string")))
    personal = spark.createDataFrame([(1, 0, 1, 5.0), (2, 0, 2, 1.0)],
                                     "answer_id long, user_id int, movie_id int, rating double")
    users = spark.createDataFrame([(0, [2.0, 1.0]), (1, [1.0, 2.0]), (2, [1.0, 1.0]), (3, [2.0, 0.0])],
                                  "user_id long, features array<float>")
    movies = spark.createDataFrame([(1, [2.0, 1.0]), (2, [0.0, 1.0]), (3, [1.0, 1.0]), (4, [1.0, 0.5])],
                                   "movie_id long, features array<float>")
    model = factors.FactorModel.from_saved(users, movies, rank=2)
    return ratings, catalog, personal, model


def test_counts_and_top_list(fixture):
    ratings = fixture[0]
    s = rating_stats(ratings).first()
    assert (s.n_ratings, s.n_users, s.n_movies) == (12, 4, 5)
    top = [(r.movie_id, r.n_votes) for r in top_voted(ratings, 3).orderBy("rank").collect()]
    assert top == [(1, 5), (2, 2), (3, 2)]


def test_split_sizes(fixture):
    ratings, _, personal, _ = fixture
    labelled = split_ratings(ratings)
    sizes = {r.split: r.n_rows for r in split_sizes(labelled).collect()}
    assert sizes == {"train": 6, "validation": 4, "test": 2}
    both = {r.split: r.n_rows for r in split_sizes(add_personal(labelled, personal, "all")).collect()}
    assert both == {"train": 8, "validation": 6, "test": 4}


@pytest.mark.parametrize("into,expected,scored", [("train", 11 / 3, 3), ("all", 11 / 5, 5)])
def test_validation_rmse_counts_rows_once(fixture, into, expected, scored):
    ratings, _, personal, model = fixture
    rows = add_personal(split_ratings(ratings), personal, into).where(F.col("split") == "validation")
    r = factors.evaluate(model, rows).first()
    assert r.rmse == pytest.approx(math.sqrt(expected))
    assert (r.n_scored, r.n_dropped) == (scored, 1)


def test_validation_rmse_as_the_pair_join_counts_it(fixture):
    ratings, _, personal, model = fixture
    rows = add_personal(split_ratings(ratings), personal, "all").where(F.col("split") == "validation")
    r = factors.rmse_pairs_joined(factors.predict(model, rows)).first()
    assert r.rmse == pytest.approx(math.sqrt(21 / 7)) and r.n_joined == 7


def test_nothing_scored_gives_null_rmse(fixture, spark):
    model = fixture[3]
    rows = spark.createDataFrame([(9, 9, 3.0)], "user_id int, movie_id int, rating double")
    r = factors.evaluate(model, rows).first()
    assert r.rmse is None and r.n_scored == 0 and r.n_dropped == 1


def test_recommend_for_the_new_user(fixture):
    _, catalog, personal, model = fixture
    users = (personal.groupBy("user_id").agg(F.collect_set("movie_id").alias("rated"))
             .join(model.user_vectors("features"), "user_id"))
    movies = model.movie_vectors("features").join(catalog.select("movie_id"), "movie_id")
    recs = attach_titles(recommend.top_k_unrated(users, movies, 50, 2), catalog).orderBy("rank").collect()
    assert [(r.movie_id, r.prediction, r.title) for r in recs] == [
        (3, 3.0, '"Gamma" Rising (1997)'), (4, 2.5, "Delta (1998)")]
    pairs = recommend.candidate_pairs(users.select("user_id", "rated"), catalog)
    assert sorted(r.movie_id for r in pairs.collect()) == [3, 4, 5, 6]


def test_join_modes_of_evaluate(fixture):
    ratings, _, personal, model = fixture
    rows = add_personal(split_ratings(ratings), personal, "all").where(F.col("split") == "validation")
    joined = factors.evaluate(model, rows, duplicates="join").first()
    assert joined.n_joined == 7 and joined.rmse == pytest.approx(math.sqrt(3.0))
    preds = factors.predict(model, rows).select("user_id", "movie_id", "prediction")
    pairs = factors.join_actuals(rows, preds)
    assert pairs.count() == 7
    rated = ratings.select("user_id", "movie_id")
    left = recommend.exclude_rated(rows.select("user_id", "movie_id"), rated)
    assert left.count() == 2


def test_one_call_recommend(fixture):
    _, catalog, personal, model = fixture
    recs = recommend.recommend(model, personal.select("user_id"), catalog, personal).orderBy("rank").collect()
    assert [(r.user_id, r.rank, r.movie_id, r.prediction) for r in recs] == [(0, 1, 3, 3.0), (0, 2, 4, 2.5)]
