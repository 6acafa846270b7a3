"""Whitening against a direct decomposition with exact integers."""

from __future__ import annotations

import numpy as np
import pytest

from corridorlab.llm import queries, whitening

SCHEMA = "vec_id bigint, embedding array<float>, deviation string"


def correlated(n: int, size: int, seed: int = 4) -> np.ndarray:
    draw = np.random.default_rng(seed)
    return (draw.normal(size=(n, size)) @ draw.normal(size=(size, size)) * np.geomspace(1, 0.05, size) / 4).astype(np.float32)


def table(spark, rows):
    return spark.createDataFrame([(i, None if v is None else [None if x is None else float(x) for x in v], "kept") for i, v in enumerate(rows)], SCHEMA)


def written(rows, folder):
    rows.write.parquet(f"{folder}/embeddings.parquet")
    return str(folder)


def test_components_equal_a_direct_decomposition(spark, tmp_path):
    good = correlated(400, 12)
    odd = [None, [None] * 12, [float("nan")] * 12, [float("inf")] * 12, [1.0] * 5, []]
    rows = [*good, *odd, good[0]]
    folder = written(table(spark, rows).repartition(5), tmp_path)
    found = {(r.vec_id, r.component): r for r in queries.whitened_embeddings(spark, folder).collect()}
    used = [i for i, v in enumerate(rows) if v is not None and len(v) == 12 and None not in list(v) and np.isfinite(v).all()]
    x = np.floor(1024 * np.array([rows[i] for i in used], np.float64)).astype(int) + 100_000
    n, sums = len(x), x.sum(axis=0)
    values, vectors = np.linalg.eigh(np.cov(x.T, bias=True))
    values, vectors = values[::-1], vectors[:, ::-1]
    assert set(found) == {(i, c) for i in used for c in range(1, 9)}
    for component in range(8):
        want = (x - sums / n) @ vectors[:, component] / np.sqrt(values[component])
        got = np.array([found[i, component + 1].whitened for i in used])
        assert np.allclose(got, want * np.sign(got @ want), rtol=0, atol=1e-8)
        assert found[used[0], component + 1].explained == pytest.approx(values[component] / values.sum(), rel=1e-10)
    for i, row in zip(used, x):
        assert (found[i, 1].n, found[i, 1].deviation) == (n, sum(int(n * a - b) ** 2 for a, b in zip(row, sums)))
    assert {r.identity_error for r in found.values()}.pop() < 1e-9


def test_vectors_without_variance_in_some_directions(spark):
    steps = np.round(correlated(50, 2) * 1024) / 1024  # whole steps keep sums exact
    flat = steps @ np.array([[1, 0, 1, 2], [0, 1, 1, 0]], np.float32)
    vectors = whitening.usable(table(spark, flat))
    fitted = whitening.fit(vectors)
    assert list(np.isnan(fitted.scales())) == [False, False, True, True]
    assert whitening.identity_error(vectors, fitted) < 1e-6
    row = whitening.whiten(vectors, fitted).first()
    assert row.whitened[2:] == [None, None] and None not in row.whitened[:2]


def test_equal_and_missing_vectors(spark, tmp_path):
    same = whitening.fit(whitening.usable(table(spark, [[1.0, 2.0]] * 3)))
    assert (same.count, same.total_variance) == (3, 0.0) and np.isnan(same.scales()).all()
    assert queries.whitened_embeddings(spark, written(table(spark, [None]), tmp_path)).collect() == []


def test_deviations_stay_exact_beyond_64_bits():
    fitted = whitening.Whitening(10**10, np.array([10**15, 0]), np.eye(2), np.ones(2), 2.0)
    rows = np.array([[100_003, 7]])
    assert whitening._deviations(rows, fitted) == [(3 * 10**10) ** 2 + (7 * 10**10) ** 2]
