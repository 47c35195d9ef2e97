"""Whitened vectors against plain matrix products."""

import numpy as np
import pytest

from salesmart.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, deviation string"


@pytest.mark.parametrize("limit", [2, 1500, 2 ** 45])
def test_cross_products_are_exact(limit):
    values = np.random.default_rng(1).integers(-limit, limit, (131, 5))
    exact = values.astype(object)
    assert (whitening.cross_products(values) == exact.T @ exact).all()


def test_whitening_equals_plain_algebra(spark):
    rng = np.random.default_rng(2)
    vectors = (rng.normal(size=(300, 10)) * np.arange(1, 11) / 20).astype(np.float32)
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)]
    odd = [(900, None, "x"), (901, [None] + [0.0] * 9, "x"), (902, [float("nan")] * 10, "x"), (903, [float("-inf")] * 10, "x"), (904, [1.0], "x")]
    usable = whitening.usable_vectors(spark.createDataFrame(rows + odd, SCHEMA).repartition(3))
    model = whitening.fit(usable)
    got = whitening.whiten(usable, model).toPandas().sort_values("vec_id")
    x = np.floor(vectors.astype(float) * 1024).astype(int) + 100_000
    variances, directions = np.linalg.eigh(np.cov(x.T, bias=True))
    plain = (x - x.mean(axis=0)) @ directions[:, :1:-1] / np.sqrt(variances[:1:-1])
    assert got["vec_id"].tolist() == list(range(300))
    assert np.allclose(np.abs(np.stack(got["whitened"])), np.abs(plain), atol=1e-9)
    assert [int(d) for d in got["deviation"]] == ((300 * x - x.sum(axis=0)) ** 2).sum(axis=1).tolist()
    assert np.allclose(model.explained, variances[:1:-1] / variances.sum())
    assert whitening.identity_error(whitening.whiten(usable, model), model) < 1e-9


def test_no_vector_one_vector_and_large_entries(spark, tmp_path):
    one = spark.createDataFrame([(None, [0.5, 1.5], None)], SCHEMA)
    model = whitening.fit(one)
    assert whitening.whiten(one, model).first().whitened == [None, None]
    assert whitening.identity_error(whitening.whiten(one, model), model) is None
    assert whitening.fit(one.limit(0)) is None
    large = spark.createDataFrame([(1, [2.0 ** 39, 1.0], "x"), (1, [0.0, 3.0], "x")], SCHEMA)
    steps = [2 ** 49, -2 ** 11]
    got = [int(r.deviation) for r in whitening.whiten(large, whitening.fit(large)).collect()]
    assert got == [sum(s * s for s in steps)] * 2
    one.limit(0).write.parquet(str(tmp_path / "embeddings.parquet"))
    assert whitening.whiten_embeddings(spark, str(tmp_path)).count() == 0
