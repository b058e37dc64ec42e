"""The blocked top-k recommender against a brute-force ranking, ties and blocks included."""

import numpy as np
import pandas as pd
import pytest

from recspark.operators.recommend import best_k, best_unrated, longest_first, top_k_unrated


def _brute(users, movies, k):
    rows = []
    for u in users.itertuples():
        rated = set(u.rated)
        cand = [(float(np.dot(u.features, m.features)), m.movie_id) for m in movies.itertuples()
                if m.movie_id not in rated]
        cand.sort(key=lambda t: (-t[0], t[1]))
        rows += [(u.user_id, i + 1, mid, p) for i, (p, mid) in enumerate(cand[:k])]
    return sorted(rows)


@pytest.mark.parametrize("max_block,step", [(1000, 512), (7, 512), (1000, 6), (15, 4)])
def test_matches_brute_force(spark, max_block, step):
    rng = np.random.default_rng(3)
    # Features on a coarse grid so that many scores tie exactly.
    movies = pd.DataFrame({"movie_id": np.arange(1, 41),
                           "features": [[float(x) for x in rng.integers(-2, 3, 3)] for _ in range(40)]})
    users = pd.DataFrame({"user_id": np.arange(100, 130),
                          "features": [[float(x) for x in rng.integers(-2, 3, 3)] for _ in range(30)],
                          "rated": [[int(x) for x in rng.choice(np.arange(1, 45), rng.integers(0, 38),
                                                                 replace=False)]
                                    for _ in range(30)]})
    users.at[0, "rated"] = list(range(1, 41))
    m_df = spark.createDataFrame([(int(a), b) for a, b in movies.itertuples(index=False)],
                                 "movie_id int, features array<double>")
    u_df = spark.createDataFrame([(int(a), b, c) for a, b, c in users.itertuples(index=False)],
                                 "user_id int, features array<double>, rated array<int>")
    got = sorted(tuple(r) for r in top_k_unrated(u_df, m_df, 5, 3, max_block=max_block, step=step).collect())
    want = _brute(users, movies, 5)
    assert [(a, b, c) for a, b, c, _ in got] == [(a, b, c) for a, b, c, _ in want]
    assert np.allclose([x[3] for x in got], [x[3] for x in want])


def test_best_k_breaks_ties_by_position():
    s = np.array([1.0, 3.0, 3.0, -np.inf, 2.0, 3.0])
    assert list(best_k(s, 2)) == [1, 2]
    assert list(best_k(s, 10)) == [1, 2, 5, 4, 0]


def test_short_movies_are_skipped_once_they_cannot_reach_the_list():
    rng = np.random.default_rng(8)
    users, movies = rng.normal(size=(300, 8)), rng.normal(size=(5000, 8)) * rng.lognormal(sigma=1.0, size=5000)[:, None]
    ids = rng.permutation(5000)
    order = longest_first(ids, movies, 100)
    ids, movies = ids[order], movies[order]
    # Every third user has rated the ten movies that would suit them best.
    best = np.argsort(-users @ movies.T, axis=1)
    n_rated = np.where(np.arange(300) % 3 == 0, 10, 0)
    rated = np.concatenate([ids[best[i, :n]] for i, n in enumerate(n_rated)])
    rows, cols, scored = best_unrated(users, n_rated, rated, ids, movies, 20, 100)
    for i, n in enumerate(n_rated):
        assert set(best[i, n:n + 20]) <= set(cols[rows == i])
    assert scored < 0.4 * 300 * 5000
