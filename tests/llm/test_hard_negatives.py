import numpy as np
import pytest
from pyspark.sql import functions as F

from starlayer.llm import hard_negatives as H

DDL = "vec_id long, embedding array<float>, label int, size string"


def brute_force(rows, is_anchor, positives=5, negatives=10, low=30, high=90):
    """Every anchor against every other row, in plain integers."""
    vectors = {}
    for vec_id, embedding, label, *_ in sorted(rows, key=str):
        if None in (vec_id, embedding, label) or any(x is None or not np.isfinite(x) for x in embedding):
            continue
        vectors.setdefault(vec_id, (label, [int(np.floor(256 * float(np.float32(x)))) for x in embedding]))
    out = []
    for a, (label, va) in vectors.items():
        if not is_anchor(a):
            continue
        scored = sorted((-sum(x * y for x, y in zip(va, v)), i, other) for i, (other, v) in vectors.items() if i != a and len(v) == len(va))
        for s, p, _ in [t for t in scored if t[2] == label][:positives]:
            fit = [(-t, i) for t, i, other in scored if other != label and low * -s <= 100 * -t <= high * -s]
            out += [(a, p, r, i, -s, t) for r, (t, i) in enumerate(fit[:negatives], 1)]
    return sorted(out)


@pytest.mark.parametrize("cell", [H.CELL, 600])
def test_equals_brute_force(spark, monkeypatch, cell):
    monkeypatch.setattr(H, "CELL", cell)
    monkeypatch.setattr(H, "BLOCK", 16)
    random = np.random.default_rng(5)
    centres = random.normal(size=(6, 8))
    near = centres[random.integers(0, 6, 300)] + random.normal(scale=0.2, size=(300, 8))
    rows = [(i, [float(np.float32(x)) for x in v], int(random.integers(0, 4)), "s") for i, v in enumerate(near)]
    rows += [(1000 + i, rows[i][1], rows[i][2], None) for i in range(20)]  # ties
    rows += [rows[7], (None, [1.0] * 8, 1, "s"), (2001, None, 1, "s"), (2002, [1.0] * 8, None, "s"), (2003, [float("nan")] * 8, 1, "s"), (2004, [None] * 8, 1, "s")]
    rows += [(2010 + i, [0.5, 0.25 * i], i % 2, "s") for i in range(6)] + [(2020, [], 1, "s"), (2030, [0.0] * 8, 1, "s")]
    got = H.hard_negatives(spark.createDataFrame(rows, DDL), F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, got.collect())) == brute_force(rows, lambda i: i % 10 == 0)


def test_no_vectors(spark):
    assert H.hard_negatives(spark.createDataFrame([], DDL), F.lit(True)).collect() == []


def test_bounds_hold_and_skip():
    random = np.random.default_rng(1)
    a, b = np.floor(random.normal(size=(2, 50, 16)) * 256)
    b[:20] = a[0] + np.floor(random.normal(size=(20, 16)) * 5)
    refs = H.reference_directions(a)
    low, high = H.score_bounds(H.angles_to(a, refs), np.linalg.norm(a, axis=1), H.angles_to(b[:20], refs), np.linalg.norm(b[:20], axis=1))
    scores = a @ b[:20].T
    assert (low <= scores.min(axis=1)).all() and (scores.max(axis=1) <= high).all()
    assert high[1:].min() < low[0]


def test_large_components_stay_exact():
    a = np.array([[2.0**30, 1.0], [3.0, -5.0]])
    assert H.integer_scores(a, a).tolist() == [[2**60 + 1, 3 * 2**30 - 5], [3 * 2**30 - 5, 34]]
    assert H.share_floor(np.array([2**61, -7, 7]), 90).tolist() == [2**61 * 9 // 10, -7, 6]
