"""Whitened vectors against numpy, on small made-up vectors."""

from __future__ import annotations

import numpy as np
import pytest

from cadenza.llm.whitening import exact_deviation, whiten

SCHEMA = "vec_id long, embedding array<float>, component string, n string"


@pytest.mark.parametrize("count_copies", [False, True])
def test_equals_numpy(spark, count_copies):
    rng = np.random.default_rng(8)
    vectors = (rng.normal(size=(60, 5)) @ rng.normal(size=(5, 5)) + 3).astype(np.float32)
    vectors[20:40] = vectors[0]  # a third of all rows share one vector
    rows = [(i, v.tolist(), "a", None) for i, v in enumerate(vectors)]
    odd = [(100, None, "a", None), (101, [1.0, None, 1.0, 1.0, 1.0], "a", None), (102, [float("nan")] * 5, None, None),
           (103, [1.0, float("inf"), 1.0, 1.0, 1.0], None, "b")]
    got = whiten(spark.createDataFrame(rows + odd, SCHEMA), components=3, count_copies=count_copies).toPandas()
    x = np.floor(64 * vectors.astype(float)).astype(np.int64)
    fit = x if count_copies else np.unique(x, axis=0)
    centred = fit - fit.mean(0)
    values, axes = np.linalg.eigh(centred.T @ centred / len(fit))
    expected = (x - fit.mean(0)) @ axes[:, ::-1][:, :3] / np.sqrt(values[::-1][:3])
    table = got.pivot(index="vec_id", columns="component", values="whitened")
    assert table.index.tolist() == list(range(60))
    assert np.allclose(np.abs(table.to_numpy()), np.abs(expected), atol=1e-9)
    assert got["n"].unique().tolist() == [len(fit)] and got["identity_error"].max() < 1e-9
    deviation = ((len(fit) * x - fit.sum(0)) ** 2).sum(1)
    assert got[got.component == 1].set_index("vec_id").deviation.loc[range(60)].tolist() == deviation.tolist()
    assert np.allclose(got[got.vec_id == 0].sort_values("component").explained, values[::-1][:3] / values.sum())


def test_tables_without_variance_give_no_rows(spark):
    same = [(1, [1.0, 2.0], "a", None), (2, [1.0, 2.0], "a", None), (2, [1.0, 2.0], "a", None)]
    for rows in ([], same[:1], same, [(1, None, None, None)], [(1, [], None, None)]):
        assert whiten(spark.createDataFrame(rows, SCHEMA)).collect() == []


def test_shorter_vectors_are_filled_with_zeros(spark):
    rows = [(1, [1.0, 0.0], "a", None), (2, [1.0], "a", None), (3, [], "a", None), (4, [0.0, 2.0], "a", None)]
    got = whiten(spark.createDataFrame(rows, SCHEMA)).toPandas().sort_values(["vec_id", "component"])
    assert got["n"].unique().tolist() == [3] and got.component.max() == 2
    assert got[got.vec_id == 1].whitened.tolist() == got[got.vec_id == 2].whitened.tolist()


def test_deviation_is_exact_beyond_double_precision():
    vectors = np.array([[10 ** 9 + 1, -3], [10 ** 9, 4]])
    assert exact_deviation(vectors, 2, [2 * 10 ** 9 + 1, 1]).tolist() == [1 + 49, 1 + 49]
    assert exact_deviation(np.array([[1 << 50]]), 1 << 20, [0]).tolist() == [(1 << 63) - 1]
