import math
import random

import numpy as np
import pytest

from glyphmill.llm import hard_negatives as mining


def brute(rows, every):
    usable = {}
    for vec_id, vector, label in rows:
        if vec_id is not None and label is not None and vector is not None and all(x is not None and math.isfinite(x) for x in vector):
            row = (label, [math.floor(256 * float(np.float32(x))) for x in vector])
            usable[vec_id] = min(usable.get(vec_id, row), row)
    found = []
    for anchor, (label, vector) in usable.items():
        if anchor % every:
            continue
        scores = sorted((-sum(a * b for a, b in zip(vector, other)), vec_id, own == label) for vec_id, (own, other) in usable.items() if vec_id != anchor)
        for positive, positive_id, _ in [s for s in scores if s[2]][:5]:
            window = [(-s, i) for s, i, same in scores if not same and -50 * positive <= -100 * s <= -95 * positive][:3]
            found += [(anchor, positive_id, rank, i, -positive, s) for rank, (s, i) in enumerate(window, 1)]
    return sorted(found)


def made_up_vectors(count=700, width=7, seed=2):
    chance = random.Random(seed)
    middles = [[chance.gauss(0, 1) for _ in range(width)] for _ in range(6)]
    rows = []
    for i in range(count):
        label = chance.randrange(6)
        rows.append((i, [m + chance.gauss(0, 0.5) for m in middles[label]], label if chance.random() < 0.8 else chance.randrange(6)))
    rows += [(count + i, rows[3][1], i % 3) for i in range(60)]  # many copies of one vector: ties
    odd = [(2000, None, 1), (2010, [0.5] * width, None), (2020, [float("nan")] * width, 1), (2030, [None] + [0.1] * (width - 1), 1), (2040, [0.0] * width, 1), (2050, [], 1), (2060, [0.5, 0.25], 2), (2070, [1e6] * width, 3), (None, [0.5] * width, 1)]
    return rows + odd + rows[:9]


@pytest.mark.parametrize("most_anchors", [1 << 14, 20])
def test_equals_brute_force(spark, monkeypatch, most_anchors):
    monkeypatch.setattr(mining, "MOST_ANCHORS", most_anchors)
    rows = made_up_vectors()
    embeddings = spark.createDataFrame([(*row, 7) for row in rows], "vec_id long, embedding array<float>, label int, cell int").repartition(4)
    got = mining.hard_negatives(embeddings, every=10).collect()
    assert sorted(map(tuple, got)) == brute(rows, 10)


def test_cells_come_by_falling_bound():
    chance = np.random.default_rng(3)
    left, right = chance.normal(size=5), chance.normal(size=4)
    found = list(mining.cells_by_bound(left, right))
    assert sorted(cell for _, cell in found) == list(range(20))
    assert all(a >= b for (a, _), (b, _) in zip(found, found[1:]))
    assert all(abs(bound - left[cell // 4] - right[cell % 4]) < 1e-12 for bound, cell in found)


def test_no_vectors(spark):
    assert mining.hard_negatives(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).count() == 0
