"""Whitening against exact integers in Python and covariances from NumPy."""

import math

import numpy as np
import pytest

from fieldpulse.llm import whitening


def rows_of(seed, count, size):
    rng = np.random.default_rng(seed)
    mixed = rng.normal(size=(count, size)) @ rng.normal(size=(size, size))
    return [(i, [float(x) for x in v], "kept") for i, v in enumerate(mixed.astype(np.float32))]


SCHEMA = "vec_id long, embedding array<float>, whitened string"


@pytest.mark.parametrize("far", [0.0, 3e9])
def test_whitened_values_and_exact_deviations(spark, far):
    rows = rows_of(1, 300, 6)
    rows += [rows[3], (None, rows[4][1], "x"), (301, [far] * 6, "x")]
    odd = [(400, None, ""), (401, [1.0, None, 1.0, 1.0, 1.0, 1.0], ""), (402, [math.nan] * 6, ""), (403, [math.inf] * 6, ""), (404, [1.0] * 5, ""), (405, [], "")]
    df = spark.createDataFrame(rows + odd, SCHEMA).repartition(5)
    model = whitening.fit(df, most=4)
    found = {r.vec_id: r for r in whitening.whiten(df, model).collect()}
    assert len(found) == len(rows) - 1 and model.rows == len(rows)
    x = [[math.floor(64 * c) + 1_000_000 for c in v] for _, v, _ in rows]
    sums = [sum(column) for column in zip(*x)]
    assert model.sums == sums
    for (i, _, _), row in zip(rows, x):
        assert int(found[i].deviation) == sum((len(rows) * c - s) ** 2 for c, s in zip(row, sums))
    if far:
        return  # next to such a vector, doubles can't tell the other directions apart
    exact = np.array(x, float) - np.array([s / len(rows) for s in sums])
    values, axes = np.linalg.eigh(exact.T @ exact / len(rows))
    assert np.allclose(model.explained, values[::-1][:4] / values.sum(), rtol=1e-6)
    white = np.array([found[i].whitened for i, _, _ in rows])
    assert model.identity_error < 1e-6
    assert np.allclose(white.T @ white / len(rows), np.eye(4), atol=1e-6)
    assert np.allclose(np.abs(white), np.abs(exact @ axes[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])), atol=1e-4)


def test_directions_without_variance_and_empty_tables(spark):
    df = spark.createDataFrame([(i, [float(i % 3), 1.0, 2.0 * (i % 3)], "") for i in range(9)], SCHEMA)
    model = whitening.fit(df)
    first = whitening.whiten(df, model).where("vec_id = 0").first()
    assert first.whitened[0] is not None and first.whitened[1:] == [None, None]
    same = df.where("vec_id = 1")
    assert whitening.fit(same).identity_error is None
    assert whitening.whiten(same, whitening.fit(same)).first().deviation == 0
    assert whitening.whiten(df.limit(0), whitening.fit(df.limit(0))).count() == 0
