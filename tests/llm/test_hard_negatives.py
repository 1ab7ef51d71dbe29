import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from citypulse.llm import hard_negatives

SCHEMA = "vec_id long, label int, embedding array<double>, id string, dim int"


def _brute(rows, positives=5, negatives=5, least=80, most=100, scale=256):
    """All scores of all pairs, in whole numbers without limits."""
    whole = {}
    for i, label, vector, *_ in rows:
        if i is None or label is None or not vector or any(x is None or not math.isfinite(x) for x in vector):
            continue
        row = (str(label), [math.floor(scale * x) for x in vector])
        whole[i] = min(row, whole.get(i, row))
    out = set()
    for a, (label, vector) in whole.items():
        if a % 100:
            continue
        score = {i: sum(x * y for x, y in zip(vector, v, strict=True)) for i, (_, v) in whole.items()
                 if i != a and len(v) == len(vector)}
        order = sorted(score, key=lambda i: (-score[i], i))
        for p in [i for i in order if whole[i][0] == label][:positives]:
            near = [i for i in order if whole[i][0] != label and least * score[p] <= 100 * score[i] <= most * score[p]]
            out |= {(a, p, rank, i, score[p], score[i]) for rank, i in enumerate(near[:negatives], 1)}
    return out


def _mined(spark, rows, **given):
    found = hard_negatives.mine(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 100 == 0, **given)
    return sorted(tuple(r) for r in found.select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score").collect())


@pytest.mark.parametrize("spread", [0.05, 1.0])
def test_equals_all_pairs(spark, monkeypatch, spread):
    monkeypatch.setattr(hard_negatives, "BLOCK_BYTES", 1 << 12)
    monkeypatch.setattr(hard_negatives, "ANCHOR_ROWS", 4)
    rng = np.random.default_rng(5)
    middles = rng.normal(size=(6, 8)) / 3
    rows = [(i * 10, int(rng.integers(4)), (middles[rng.integers(6)] + rng.normal(size=8) * spread / 3).round(2).tolist(), "x", 1)
            for i in range(300)]
    assert _mined(spark, rows) == sorted(_brute(rows))
    assert _mined(spark, rows, positives=2, negatives=3, least_percent=50, most_percent=95) == sorted(
        _brute(rows, 2, 3, 50, 95))


def test_odd_rows(spark):
    nan, inf = math.nan, math.inf
    rows = [(0, 1, [1.0, 0.0], None, 0), (1, 1, [0.5, 0.5], None, 0), (2, 2, [0.45, 1.0], None, 0), (3, 2, [0.45, 1.0], None, 0),
            (3, 2, [0.45, 1.0], None, 0), (4, None, [0.5, 0.0], None, 0), (5, 2, None, None, 0), (6, 2, [], None, 0),
            (7, 2, [nan, 1.0], None, 0), (8, 2, [0.5, inf], None, 0), (9, 2, [0.5, None], None, 0), (None, 2, [0.5, 0.0], None, 0),
            (10, 2, [0.5], None, 0), (11, 1, [-1.0, 0.0], None, 0), (12, 2, [-0.9, 0.0], None, 0), (100, 3, [0.5, 0.1], None, 0),
            (200, 2, [0.0, 0.0], None, 0), (13, 2, [1e300, 0.0], None, 0)]
    assert _mined(spark, rows) == sorted(_brute(rows[:-1]))
    assert _mined(spark, []) == []


def test_large_numbers_stay_exact(spark):
    rows = [(0, 1, [1e5, 1e5 + 1], "", 0), (1, 1, [2e5, 3.0], "", 0), (2, 2, [2e5, 2.0], "", 0), (3, 2, [2e5, 2.5], "", 0),
            (4, 2, [2e5, 3.0], "", 0), (5, 2, [2e5, 3.00390625], "", 0)]
    assert _mined(spark, rows) == sorted(_brute(rows))


def test_most_scores_of_near_anchors_are_bounded_away():
    rng = np.random.default_rng(1)
    far = rng.integers(-900, 900, size=(20_000, 16))
    anchors = far[0] + rng.integers(-3, 4, size=(50, 16))
    tree = hard_negatives.spanning_tree(anchors.astype(float))
    assert sorted(at for at, _, _ in tree) == list(range(50))
    assert max(edge for _, _, edge in tree) < 20
    best = hard_negatives.best_in_windows(
        (np.arange(50), np.zeros(50), anchors), [[(-(1 << 62), 1 << 62)]] * 50, (np.arange(100, 20_100), np.zeros(20_000), far), True, 5)
    scores = anchors @ far.T
    for at in range(50):
        assert best[at][0][0].tolist() == np.sort(scores[at])[::-1][:5].tolist()
