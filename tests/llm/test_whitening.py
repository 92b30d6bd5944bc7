"""Whitened vectors against a direct eigendecomposition."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketlake.llm import whitening

VECTORS = "vec_id long, embedding array<float>, n string, whitened string"


def expected(vectors, count):
    """Distinct rows, deviations, whitened rows and parts of the variance, by the covariance matrix."""
    x = np.floor(256 * np.array(vectors, "f4").astype("f8"))
    fit = np.unique(x, axis=0)
    centred = fit - fit.mean(axis=0)
    values, found = np.linalg.eigh(centred.T @ centred / len(fit))
    values, found = values[::-1][:count], found[:, ::-1][:, :count]
    apart = [sum((len(fit) * int(a) - int(s)) ** 2 for a, s in zip(row, fit.sum(axis=0))) for row in x]
    return len(fit), apart, (x - fit.mean(axis=0)) @ found / np.sqrt(values), values / np.trace(centred.T @ centred / len(fit))


@pytest.mark.parametrize("kind", ["plain", "flat", "thin"])
def test_whitening_equals_a_direct_decomposition(spark, kind):
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(300, 12)) * {"plain": np.arange(1, 13), "flat": 1.0, "thin": [5, 3] + [0] * 10}[kind]
    vectors = np.concatenate([vectors, vectors[:40], np.repeat(vectors[:1], 60, axis=0)])
    rows = [(i, [float(c) for c in v]) for i, v in enumerate(vectors)]
    odd = [None, [], [None] * 12, [float("nan")] * 12, [float("inf")] + [0.0] * 11, [1.0, 2.0]]
    rows += [(1000 + i, v) for i, v in enumerate(odd)]
    found = whitening.whiten(spark.createDataFrame([(*r, "x", "x") for r in rows], VECTORS)).collect()
    size = 2 if kind == "thin" else 4
    count, apart, whitened, explained = expected(vectors, size)
    assert len(found) == size * len(vectors)
    signs = {}
    for row in sorted(found, key=lambda r: (r["component"], -abs(whitened[r["vec_id"], r["component"] - 1]))):
        at = row["vec_id"], row["component"] - 1
        assert row["n"] == count and row["deviation"] == apart[at[0]] and row["identity_error"] < 1e-9
        sign = signs.setdefault(at[1], np.sign(row["whitened"] * whitened[at]))
        assert row["whitened"] == pytest.approx(sign * whitened[at], abs=1e-8)
        assert row["explained"] == pytest.approx(explained[at[1]], rel=1e-10)


def test_equal_variances_are_all_found():
    rows = np.kron(np.eye(6), [[3.0], [-3.0]])[:, [0, 1, 2, 3, 4, 5]] / 6

    def product(directions, triangle, held):
        images = rows @ directions
        earlier = np.linalg.solve(triangle.T, images[:, :-1].T) if len(triangle) else np.zeros((0, 12))
        u = images[:, -1] - (held * earlier[-1] if len(triangle) else 0.0)
        return np.concatenate([earlier @ u, [u @ u], rows.T @ u])

    values, found = whitening.Bidiagonal(product, 6).best(6)
    assert np.allclose(values**2, 0.5) and np.allclose(found.T @ found, np.eye(6))


def test_vectors_without_variation(spark):
    same = spark.createDataFrame([(i, [1.0, 2.0], "x", "x") for i in range(3)], VECTORS)
    assert whitening.whiten(same).collect() == []
    assert whitening.whiten(same.where("false")).collect() == []


def test_steps_read_few_rows_in_few_tasks(spark, monkeypatch):
    read = []

    def watched(blocks, *args, summed=whitening.summed):
        read.append((blocks.rdd.getNumPartitions(), blocks.agg(F.sum("rows")).first()[0]))
        return summed(blocks, *args)

    monkeypatch.setattr(whitening, "summed", watched)
    # As many small files as there are shuffle partitions, each read by a task of its own.
    many = {
        "spark.sql.shuffle.partitions": "40",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.files.maxPartitionBytes": "1k",
    }
    before = {key: spark.conf.get(key) for key in many}
    vectors = np.random.default_rng(6).normal(size=(500, 5))
    try:
        for key, value in many.items():
            spark.conf.set(key, value)
        df = spark.createDataFrame([(i, [float(c) for c in v], "x", "x") for i, v in enumerate(vectors)], VECTORS)
        assert whitening.fit(whitening.whole_vectors(df, 256.0), 4, 256.0)[1] < 1e-9
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    assert max(tasks for tasks, _ in read) <= 2
    assert sum(rows > 5 for _, rows in read) <= 3
