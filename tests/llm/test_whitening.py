"""Whitened components against a direct computation on the distinct vectors."""

from __future__ import annotations

import math

import numpy as np
import pytest

from kerbside.llm.whitening import RESULT, whiten

SCHEMA = "vec_id long, embedding array<float>, size string"


def table(spark, vectors):
    return spark.createDataFrame([(i, vector, "x") for i, vector in enumerate(vectors)], SCHEMA)


@pytest.mark.parametrize("by_count", [False, True])
def test_components_match_a_direct_computation(spark, by_count):
    rng = np.random.default_rng(0)
    vectors = (rng.normal(size=(300, 6)) * [1, 2, 0.3, 1, 0.1, 3]).astype(np.float32)
    vectors = np.concatenate([vectors, np.repeat(vectors[:1], 150, 0), vectors[:1] + 1e-6])
    odd = [None, [], [1.0, None, 0.0, 0.0, 0.0, 0.0], [math.nan] * 6, [math.inf] * 6, [1.0, 2.0]]
    rows = whiten(table(spark, [*vectors.tolist(), *odd]), by_count=by_count).collect()
    x = np.floor(vectors.astype(float) * 256).astype(int)
    fit = x if by_count else np.unique(x, axis=0)
    centred = x - fit.mean(0)
    values, axes = np.linalg.eigh(np.cov(fit.T, bias=True))
    assert len(rows) == 4 * len(x) and {r.n for r in rows} == {len(fit)} and rows[0].identity_error < 1e-9
    expected = centred @ axes[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    found = np.zeros_like(expected)
    for r in rows:
        found[r.vec_id, r.component - 1] = r.whitened
        assert r.deviation == sum((len(fit) * a - s) ** 2 for a, s in zip(x[r.vec_id].tolist(), fit.sum(0).tolist()))
        assert r.explained == pytest.approx(values[-r.component] / values.sum())
    assert np.allclose(found * np.sign(found[0] * expected[0]), expected)


def test_tables_without_variance(spark):
    empty = whiten(table(spark, []))
    assert empty.collect() == [] and empty.schema.simpleString() == spark.createDataFrame([], RESULT).schema.simpleString()
    assert whiten(table(spark, [None, []])).collect() == []
    same = whiten(table(spark, [[0.5, 0.25]] * 3)).collect()
    assert len(same) == 6 and {(r.n, r.deviation, r.whitened, r.explained, r.identity_error) for r in same} == {(1, 0, None, None, None)}
    line = whiten(table(spark, [[0.5, 0.25], [-0.5, 0.25]])).collect()
    assert sorted((r.vec_id, r.component, r.whitened and round(abs(r.whitened), 9), r.explained) for r in line) == [
        (0, 1, 1.0, 1.0), (0, 2, None, 0.0), (1, 1, 1.0, 1.0), (1, 2, None, 0.0)]
    large = whiten(table(spark, [[1e12, 0.0], [-1e12, 0.0]])).collect()
    assert {r.deviation for r in large} == {None}
