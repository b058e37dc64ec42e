"""Nearest rows by cosine against brute force, with unusable vectors and ties."""

import numpy as np
import pytest

from recspark.operators.similar import most_similar


@pytest.mark.parametrize("per_block", [1000, 40, 12])
def test_matches_brute_force(spark, per_block):
    rng = np.random.default_rng(4)
    # A coarse grid gives many equal directions and a few zero vectors.
    vectors = {int(i): [float(x) for x in rng.integers(-2, 3, 3)] for i in rng.permutation(90)}
    rows = [*vectors.items(), (200, [1.0, None, 0.0]), (201, [float("nan"), 1.0, 0.0]), (202, [float("inf"), 1.0, 0.0]), (203, None), (204, [0.0] * 3)]
    usable = {i: np.array(v) / np.linalg.norm(v) for i, v in vectors.items() if any(v)}
    got = most_similar(spark.createDataFrame(rows, "id int, features array<double>"), 3, 7, per_block).collect()
    assert sorted((r.id, r["rank"]) for r in got) == sorted((i, n + 1) for i in usable for n in range(7))
    listed = {(r.id, r["rank"]): r for r in got}
    for i, v in usable.items():
        near = sorted((-round(float(v @ w), 9), j) for j, w in usable.items() if j != i)[:7]
        own = [listed[i, n + 1] for n in range(7)]
        assert [round(r.similarity, 9) for r in own] == [-s for s, _ in near]
        # Similarities that differ by rounding alone may stand in either order.
        assert all(r.similar_id != i and abs(float(v @ usable[r.similar_id]) - r.similarity) < 1e-9 for r in own)
        assert len({r.similar_id for r in own}) == 7


def test_no_usable_vector_gives_no_rows(spark):
    assert most_similar(spark.createDataFrame([(1, [0.0])], "id int, features array<double>"), 1).collect() == []
