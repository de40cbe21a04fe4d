"""Hard negatives against a search over all rows."""

import numpy as np
import pytest

from cohortlens.llm.hard_negatives import mine_hard_negatives

SCHEMA = "vec_id long, label int, embedding array<float>, is_anchor string"


def plain(rows, is_anchor, positives=5, negatives=5):
    points = {}
    for vec_id, label, vector, _ in rows:
        if None in (vec_id, label, vector) or None in vector or not np.isfinite(vector).all():
            continue
        point = (label, [int(np.floor(256 * float(np.float32(x)))) for x in vector])
        points[vec_id] = min(points.get(vec_id, point), point)
    out = []
    for a, (label, vector) in points.items():
        if not is_anchor(a):
            continue
        scores = sorted((-sum(x * y for x, y in zip(vector, v)), i) for i, (_, v) in points.items() if i != a)
        for p, positive in [(-s, i) for s, i in scores if points[i][0] == label][:positives]:
            near = [(-s, i) for s, i in scores if points[i][0] != label and 80 * p <= -100 * s <= 100 * p]
            out += [(a, positive, r, i, p, s) for r, (s, i) in enumerate(near[:negatives], 1)]
    return sorted(out)


@pytest.mark.parametrize("spread", [0.05, 0.6])
def test_equals_a_search_over_all_rows(spark, spread):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(12, 8))
    vectors = centres[rng.integers(0, 12, 1500)] + spread * rng.normal(size=(1500, 8))
    vectors /= np.linalg.norm(vectors, axis=1)[:, None]
    vectors[::9] = vectors[0]  # many equal rows, so many ties
    rows = [(i, int(i % 3), v.tolist(), "") for i, v in enumerate(vectors)]
    found = mine_hard_negatives(spark.createDataFrame(rows, SCHEMA), "vec_id % 20 = 0").collect()
    assert sorted(map(tuple, found)) == plain(rows, lambda i: i % 20 == 0)


def test_odd_rows(spark):
    rows = [(0, 1, [1.0, 0.0], ""), (1, 1, [0.9, 0.1], ""), (2, 2, [0.8, 0.3], ""), (2, 2, [0.8, 0.3], ""),
            (3, 2, [0.85], ""), (4, None, [1.0, 0.0], ""), (5, 2, None, ""), (6, 2, [None, 1.0], ""),
            (7, 2, [float("nan"), 1.0], ""), (None, 2, [1.0, 0.0], ""), (8, 2, [float("inf"), 0.0], ""), (9, 3, [], ""),
            (10, 1, [-1.0, 0.0], "")]
    found = mine_hard_negatives(spark.createDataFrame(rows, SCHEMA), "vec_id in (0, 9)").collect()
    assert sorted(map(tuple, found)) == plain(rows, lambda i: i in (0, 9))
    assert [r.negative_id for r in found] == [3, 2]


def test_empty_tables(spark):
    assert mine_hard_negatives(spark.createDataFrame([], SCHEMA), "vec_id = 0").collect() == []
    one = spark.createDataFrame([(1, 1, [1.0], "")], SCHEMA)
    assert mine_hard_negatives(one, "vec_id = 0").collect() == []
    assert mine_hard_negatives(one, "vec_id = 1").collect() == []
