"""Sketch-based jobs stay within their stated error of the exact answers."""

import math

import pytest

from recspark.operators import votes
from recspark.plans import approx, inputs
from tests.helpers import data_dir


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def base(request):
    return data_dir(request.param)


def _position_ok(value, sorted_values, q, tol):
    n = len(sorted_values)
    target = math.ceil(q * n)
    positions = [i + 1 for i, v in enumerate(sorted_values) if v == value]
    return any(abs(p - target) <= tol for p in positions)


def test_distinct_counts(spark, base):
    exact = votes.rating_stats(inputs.ratings(spark, base)).first()
    est = approx.approx_distinct_counts(spark, base).first()
    assert est.n_ratings == exact.n_ratings
    assert abs(est.n_users_est - exact.n_users) <= 0.03 * exact.n_users
    assert abs(est.n_movies_est - exact.n_movies) <= 0.03 * exact.n_movies
    assert approx.approx_distinct_counts(spark, base).first() == est


def test_daily_active_users(spark, base):
    exact = {r.day: r for r in votes.daily_rating_counts(inputs.ratings(spark, base)).collect()}
    est = {r.day: r for r in approx.approx_daily_active_users(spark, base).collect()}
    assert set(exact) == set(est)
    for d, r in exact.items():
        assert est[d].n_ratings == r.n_ratings
        assert abs(est[d].n_users_est - r.n_users) <= max(2, 0.03 * r.n_users)


def test_top_voted_estimates(spark, base):
    counts = {r.movie_id: r.n_votes for r in votes.movie_votes(inputs.ratings(spark, base)).collect()}
    n = sum(counts.values())
    rows = approx.approx_top_voted(spark, base).orderBy("rank").collect()
    assert len({r.movie_id for r in rows}) == len(rows) <= 50
    for r in rows:
        assert counts[r.movie_id] <= r.n_votes_est <= counts[r.movie_id] + 0.001 * n
    fiftieth = sorted(counts.values(), reverse=True)[min(49, len(counts) - 1)]
    must = {m for m, c in counts.items() if c > fiftieth + 0.002 * n}
    assert must <= {r.movie_id for r in rows}
    assert [r.rank for r in rows] == list(range(1, len(rows) + 1))


def test_movie_rating_quantiles(spark, base):
    pdf = inputs.ratings(spark, base).select("movie_id", "rating").toPandas()
    got = {r.movie_id: r for r in approx.approx_movie_rating_quantiles(spark, base).collect()}
    for movie, g in pdf.groupby("movie_id"):
        vals = sorted(g["rating"])
        tol = max(1, 0.01 * len(vals))
        r = got[movie]
        assert r.n_votes == len(vals)
        assert _position_ok(r.median_rating, vals, 0.5, tol)
        assert _position_ok(r.p90_rating, vals, 0.9, tol)


def test_user_activity_percentiles(spark, base):
    counts = sorted(inputs.ratings(spark, base).groupBy("user_id").count().toPandas()["count"])
    r = approx.approx_user_activity_percentiles(spark, base).first()
    assert r.n_users == len(counts) and r.max_count == counts[-1]
    tol = max(1, 0.005 * len(counts))
    for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
        assert _position_ok(v, counts, q, tol)


def test_an_overflowing_sketch_reports_only_what_it_vouches_for(spark):
    from recspark.operators.approx import approx_top_voted as sketch_top
    ratings = inputs.ratings(spark, data_dir("sf0.01"))
    small = sketch_top(ratings, 50, capacity=64).collect()
    true = {r.movie_id: r.n_votes for r in votes.movie_votes(ratings).collect()}
    slack = 3.5 / 64 * sum(true.values())
    assert len(small) <= 50
    assert all(abs(r.n_votes_est - true[r.movie_id]) <= slack for r in small)
