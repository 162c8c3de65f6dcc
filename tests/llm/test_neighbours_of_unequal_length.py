"""Neighbours of vectors whose lengths differ, and of tables that hold few vectors in a partition."""

import numpy as np
import pytest

from fieldpulse.llm import neighbours


@pytest.mark.parametrize("longer", [3, 100, None])
def test_recall_when_lengths_differ(spark, longer):
    rng = np.random.default_rng(7)
    centres = rng.normal(size=(30, 16)) * 2
    data = centres[rng.integers(30, size=4000)] + rng.normal(size=(4000, 16))
    data /= np.linalg.norm(data, axis=1, keepdims=True)
    if longer:
        data[11] *= longer
    else:
        data *= rng.lognormal(0, 0.5, len(data))[:, None]
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(data)], "id long, vector array<double>")
    found = {}
    for r in neighbours.nearest(df, df.where("id % 20 = 0")).collect():
        found.setdefault(r.query_id, set()).add(r.id)
    hits = 0
    for q in range(0, 4000, 20):
        scores = data @ data[q]
        scores[q] = -np.inf
        hits += len(found[q] & set(np.argsort(-scores)[:20]))
        assert len(found[q]) == 20
    assert hits >= 0.95 * 20 * 200


def test_partitions_that_hold_enough_vectors():
    likely = np.array([[0.9, 0.08, 0.01, 0.006, 0.004]])
    assert [list(c) for c in neighbours.chosen_partitions(likely, np.array([50, 50, 50, 50, 50]), 20)] == [[0, 1, 2]]
    assert [list(c) for c in neighbours.chosen_partitions(likely, np.array([5, 5, 5, 5, 50]), 20)] == [[0, 1, 2, 3, 4]]
    assert [list(c) for c in neighbours.chosen_partitions(likely, np.array([5, 5, 5, 5, 0]), 20)] == [[0, 1, 2, 3, 4]]
