import numpy as np
from pyspark.sql import functions as F

from citypulse.llm import nearest
from citypulse.llm.nearest import nearest_neighbours

SCHEMA = "vec_id long, embedding array<float>, rank string, score string"


def found(spark, rows, **options):
    frame = spark.createDataFrame([(i, v, "x", "y") for i, v in rows], SCHEMA)
    return [tuple(r) for r in nearest_neighbours(frame, F.col("vec_id") % 20 == 0, **options)
            .orderBy("query_id", "rank").collect()]


def test_agrees_with_brute_force(spark, monkeypatch):
    monkeypatch.setattr(nearest, "MAX_CANDIDATE_ROWS", 300)
    monkeypatch.setattr(nearest, "TILE_ROWS", 100)
    monkeypatch.setattr(nearest, "QUERY_ROWS", 30)
    rnd = np.random.default_rng(7)
    data = rnd.normal(size=(1500, 24)).astype(np.float32)
    data[200:900] = data[0]  # one very common vector
    data[1000:1010] *= 1e-3
    out = found(spark, [(i, v.tolist()) for i, v in enumerate(data)], k=20)
    exact = data.astype(float)
    want = []
    for q in range(0, 1500, 20):
        scores = (exact * exact[q]).sum(axis=1)
        order = [i for i in np.lexsort((np.arange(1500), -scores)) if i != q][:20]
        want += [(q, r, i) for r, i in enumerate(order, 1)]
    assert [t[:3] for t in out] == want
    assert np.allclose([t[3] for t in out], [(exact[q] * exact[i]).sum() for q, _, i in want], rtol=1e-12)


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [1.0, 0.0]), (1, [2.0, 5.0]), (1, [2.0, 5.0]), (2, None), (3, []), (4, [0.0, 0.0]), (5, [1.0, None]),
            (6, [nan, 1.0]), (7, [inf, 1.0]), (8, [1.0, 2.0, 3.0]), (9, [-1.0, 0.0]), (None, [1.0, 1.0]),
            (20, None), (40, [1.0, 1.0, 1.0]), (60, [1.0])]
    assert found(spark, rows) == [(0, 1, 1, 2.0), (0, 2, 9, -1.0), (40, 1, 8, 6.0)]
    assert found(spark, []) == []
