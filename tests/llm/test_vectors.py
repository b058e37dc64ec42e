"""Vector links and neighbours against brute force."""

import numpy as np

from recspark.llm import vectors

SCHEMA = "vec_id long, embedding array<float>, label int"


def _table(spark, n=600):
    draw = np.random.default_rng(4)
    rows = draw.normal(size=(n, 64)).astype("f4")
    rows[100:160] = rows[100] + 0.25 * draw.normal(size=(60, 64)).astype("f4")
    rows[200:220] = rows[200]
    data = [(i, row.tolist(), i % 2 if i < 100 else 0) for i, row in enumerate(rows)]
    odd = [(1000, None, 0), (1001, [0.0] * 64, 0), (1002, [float("nan")] * 64, 0), (1003, rows[200].tolist(), None)]
    return spark.createDataFrame(data + odd, SCHEMA), rows.astype(float), np.array([d[2] for d in data])


def test_links_match_brute_force(spark):
    table, rows, labels = _table(spark)
    unit = rows / np.linalg.norm(rows, axis=1)[:, None]
    near = (unit @ unit.T >= 0.93) & (labels[:, None] == labels)
    np.fill_diagonal(near, False)
    got = {r.vec_id: r for r in vectors.near_duplicate_vectors(table).collect()}
    assert [got[i].n_links for i in range(len(rows))] == near.sum(axis=1).tolist()
    assert all(got[i].component_id == got[int(np.flatnonzero(near[i])[0])].component_id for i in np.flatnonzero(near.any(axis=1)))
    assert all(got[i].n_links == 0 and got[i].kept for i in (1000, 1001, 1002, 1003))


def test_search_finds_nine_tenths(spark):
    table, rows, _ = _table(spark)
    got = vectors.nearest_vectors(table.where("vec_id % 20 = 0"), table.where("vec_id < 1000"), 20).collect()
    found = {(r.query_id, r.vec_id) for r in got}
    queries = range(0, len(rows), 20)
    want = {(q, int(i)) for q in queries for i in [i for i in np.argsort(-(rows @ rows[q]), kind="stable") if i != q][:20]}
    assert len(found & want) >= 0.9 * len(want)


def _recall(spark, rows, k=20, **how):
    table = spark.createDataFrame([(i, row.tolist()) for i, row in enumerate(rows)], "vec_id long, embedding array<double>")
    got = {}
    for r in vectors.nearest_vectors(table.where("vec_id % 5 = 0"), table, k, **how).collect():
        got.setdefault(r.query_id, set()).add(r.vec_id)
    want = {q: {int(i) for i in [i for i in np.argsort(-(rows @ rows[q]), kind="stable") if i != q][:k]} for q in range(0, len(rows), 5)}
    assert {q: len(x) for q, x in got.items()} == {q: len(x) for q, x in want.items()}
    return sum(len(got[q] & want[q]) for q in want) / sum(map(len, want.values()))


def test_search_over_few_vectors_finds_all(spark):
    assert _recall(spark, np.random.default_rng(1).normal(size=(15, 64))) == 1


def test_vectors_opposite_a_cluster_find_their_number(spark):
    draw = np.random.default_rng(2)
    rows = np.ones(64) + 0.1 * draw.normal(size=(405, 64))
    rows[400:] *= -1
    assert _recall(spark, rows, share=0.05) > 0


def test_search_finds_nine_tenths_in_more_dimensions(spark):
    assert _recall(spark, np.random.default_rng(3).normal(size=(600, 256))) >= 0.9
