import numpy as np
import pytest

from jobspark.llm import whitening


def plain(x, count=4):
    """Components, variances and spread of distinct whole vectors, in double precision."""
    fit = np.unique(x, axis=0).astype(float)
    values, vectors = np.linalg.eigh(np.cov(fit.T, bias=True))
    order = np.argsort(-values)[:count]
    return fit, values[order], vectors[:, order].T, values.sum()


def test_whitened_vectors_match_plain_ones(spark):
    r = np.random.default_rng(3)
    vectors = (r.normal(size=(300, 12)) * np.linspace(2, 0.1, 12)).astype(np.float32)
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(900 + i, vectors[5].tolist()) for i in range(40)]
    odd = [(1000, None), (1001, []), (1002, [float("nan")] * 12), (1003, [None] + [0.0] * 11), (None, vectors[1].tolist()),
           (1004, [float("inf")] * 12), (1005, [1e300] * 12)]
    table = spark.createDataFrame([(*row, "x") for row in rows + odd], "vec_id long, embedding array<float>, n string")
    got = whitening.whiten(table).toPandas()
    x = np.floor(vectors.astype(float) * 256).astype(int)
    fit, values, components, total = plain(x)
    assert len(got) == 4 * (len(rows) + 1)
    assert set(got["n"]) == {300} and got["identity_error"].max() < 1e-9 and got["identity_error"].nunique() == 1
    for k in range(4):
        mine = got[(got["component"] == k + 1) & got["vec_id"].notna()].sort_values("vec_id")
        expected = (np.vstack([x, np.tile(x[5], (40, 1))]) - fit.mean(axis=0)) @ components[k] / np.sqrt(values[k])
        sign = np.sign(mine["whitened"].iloc[0] * expected[0])
        np.testing.assert_allclose(mine["whitened"], sign * expected, atol=1e-8)
        np.testing.assert_allclose(mine["explained"], values[k] / total, rtol=1e-9)
    first = got[got["component"] == 1].set_index("vec_id")["deviation"]
    for i in (0, 7, 299):
        assert first[i] == sum((300 * int(v) - int(s)) ** 2 for v, s in zip(x[i], x.sum(axis=0)))


def test_few_dimensions_other_lengths_and_nothing(spark):
    build = lambda rows: spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    assert whitening.whiten(build([])).count() == 0
    assert whitening.whiten(build([(1, [1.0, 2.0]), (2, [1.0, 2.0])])).count() == 0
    flat = whitening.whiten(build([(i, [float(i), 2.0 * i, 1.0]) for i in range(5)] + [(9, [1.0]), (10, [2.0])])).toPandas()
    assert sorted(flat["vec_id"]) == [0, 1, 2, 3, 4, 9, 10] and set(flat["component"]) == {1}
    assert set(flat["n"]) == {5, 2} and (abs(flat["explained"] - 1) < 1e-12).all()


@pytest.mark.parametrize("close", [0, 1])
def test_equal_and_close_variances(spark, close):
    """Two roots that agree to 12 digits, or wholly: doubles alone can't tell their vectors apart."""
    turn, big = np.array([[3, -4, 0], [4, 3, 0], [0, 0, 5]], object), 10 ** 12
    matrix = turn @ np.diag([big + close, big, 7]).astype(object) @ turn.T
    polynomial = whitening.characteristic_polynomial(spark, matrix)
    assert polynomial == [-(25 ** 3) * (big + close) * big * 7,
                          25 ** 2 * ((big + close) * big + 7 * (2 * big + close)), -25 * (2 * big + close + 7), 1]
    roots, vectors = whitening.principal_components(matrix, polynomial, 3)
    np.testing.assert_allclose(vectors @ vectors.T, np.eye(3), atol=1e-15)
    np.testing.assert_allclose(roots, [25 * (big + close), 25 * big, 175], rtol=1e-15)
    if close:
        np.testing.assert_allclose(np.abs(vectors[0]), [0.6, 0.8, 0], atol=1e-15)


def test_sums_of_large_numbers_are_exact():
    r = np.random.default_rng(1)
    x = r.integers(-2 ** 61, 2 ** 61, (50, 3))
    assert (whitening._products(x) == x.astype(object).T @ x.astype(object)).all()
