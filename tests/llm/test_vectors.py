"""Hard negatives and whitening against plain recomputations."""

import numpy as np
import pytest

from auditlens.llm import hard_negatives, whitening

SCHEMA = "vec_id long, embedding array<double>, label int, x int, rank string"
ODD = [(9001, None), (9100, [None] * 8), (9200, [float("nan")] * 8), (9300, [float("inf")] * 8), (9400, [1.0, 2.0]),
       (9500, [])]


def made_up_rows(n=900, dims=8):
    """Clustered vectors with a large group of copies, labels that cut across clusters, and odd rows."""
    rnd = np.random.default_rng(4)
    v = rnd.normal(size=(12, dims))[rnd.integers(0, 12, n)] + 0.3 * rnd.normal(size=(n, dims))
    v[200:450] = v[200]
    label = rnd.integers(0, 3, n)
    rows = [(i, x.tolist(), int(k), 0, "r") for i, (x, k) in enumerate(zip(v, label))]
    return rows, [(i, x, 1, 0, "r") for i, x in ODD]


def test_products_are_exact():
    rnd = np.random.default_rng(2)
    for size in (1, 40, 5000, 1 << 21):
        a, c = rnd.integers(-size, size + 1, (7, 33)), rnd.integers(-size, size // 2 + 1, (101, 33))
        assert (hard_negatives.products(a, c) == a @ c.T).all()
    assert (hard_negatives.products(a[:, :1] * 0, c[:3, :1] * 0) == 0).all()
    with pytest.raises(OverflowError):
        hard_negatives.products(a << 20, c)


def expected_negatives(rows, every):
    x = {i: np.floor(256 * np.array(v)).astype(np.int64) for i, v, *_ in rows}
    label = {i: k for i, _, k, *_ in rows}
    out = set()
    for a in [i for i in x if i % every == 0]:
        score = sorted((-int(x[a] @ x[i]), i) for i in x if i != a)
        for p, positive in [(-s, i) for s, i in score if label[i] == label[a]][:5]:
            fitting = [(-s, i) for s, i in score if label[i] != label[a] and 30 * p <= -100 * s <= 90 * p]
            out |= {(a, positive, r, i, p, s) for r, (s, i) in enumerate(fitting[:10], 1)}
    return out


def test_negatives_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "GROUP_BYTES", 1500)
    monkeypatch.setattr(hard_negatives, "_CANDIDATES", 100)
    rows, odd = made_up_rows()
    vectors = spark.createDataFrame([*rows, *odd, (None, [1.0] * 8, 1, 0, "r"), (9600, [1.0] * 8, None, 0, "r")], SCHEMA).repartition(5)
    got = hard_negatives.mine_negatives(vectors, vectors.where("vec_id % 25 = 0")).collect()
    # The two-component row is an anchor by its id, but has no others of its length.
    assert {tuple(r) for r in got} == expected_negatives(rows, 25) and len(got) == len(set(got)) > 500


def test_no_negatives_without_rows(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert hard_negatives.mine_negatives(none, none).count() == 0
    alone = spark.createDataFrame([(100, [1.0, 0.5], 1, 0, "r")], SCHEMA)
    assert hard_negatives.mine_negatives(alone, alone).count() == 0


def test_factorisation_equals_the_eigenvalues():
    rnd = np.random.default_rng(6)
    for dims, rank in ((1, 1), (5, 5), (9, 4), (64, 64), (33, 32)):
        b = rnd.normal(size=(dims, rank)) * 10.0 ** -rnd.integers(0, 5, rank)
        values, vectors = whitening.one_sided_jacobi(whitening.pivoted_cholesky(b @ b.T))
        assert len(values) == rank
        assert np.allclose(values, np.linalg.eigvalsh(b @ b.T)[::-1][:rank], rtol=1e-6, atol=1e-13 * values[0])
        assert np.allclose(vectors.T @ vectors, np.eye(rank), atol=1e-9)
        assert np.allclose(vectors * values @ vectors.T, b @ b.T, atol=1e-12 * values[0])


def test_whitening_equals_plain_statistics(spark):
    rows, odd = made_up_rows()
    got = whitening.whiten(spark.createDataFrame([*rows, *odd, rows[3]], SCHEMA).repartition(5)).collect()
    assert len(got) == 4 * (len(rows) + 1)
    x = {i: np.floor(256 * np.array(v)).astype(np.int64) for i, v, *_ in rows}
    distinct = np.unique(np.array(list(x.values())), axis=0)
    n, sums = len(distinct), distinct.sum(axis=0)
    values, vectors = np.linalg.eigh(np.cov(distinct.T, bias=True))
    for c in range(1, 5):
        own = {r.vec_id: r for r in got if r.component == c}
        want = np.array([(x[i] - sums / n) @ vectors[:, -c] for i in own]) / np.sqrt(values[-c])
        have = np.array([r.whitened for r in own.values()])
        assert np.allclose(have * np.sign(have @ want), want, atol=1e-9)
        for i, r in own.items():
            assert r.n == n and r.deviation == int(((n * x[i] - sums) ** 2).sum())
            assert np.isclose(r.explained, values[-c] / values.sum(), rtol=1e-9) and 0 <= r.identity_error < 1e-9


def test_whitening_of_tables_that_hardly_vary(spark):
    rows = lambda *vs: spark.createDataFrame([(i, v, 0, 0, "r") for i, v in enumerate(vs)], SCHEMA)
    assert whitening.whiten(rows()).count() == 0
    assert whitening.whiten(rows([1.0, 2.0], [1.0, 2.0])).count() == 0
    line = whitening.whiten(rows([0.0, 2.0], [1.0, 2.0], [1.0, 2.0])).orderBy("vec_id").collect()
    assert np.allclose([(r.vec_id, r.component, r.whitened, r.explained) for r in line], [(0, 1, -1, 1), (1, 1, 1, 1), (2, 1, 1, 1)])


def test_deviations_beyond_a_long_are_null():
    model = whitening.Whitening(1 << 31, np.array([0]), None, None, None, 0.0)
    assert model.deviation(np.array([[1], [2]])) == [1 << 62, None]
