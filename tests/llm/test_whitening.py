import numpy as np
import pytest

from eventrules.llm.whitening import count_above, leading_components, whiten


def test_components_are_the_leading_eigenvectors():
    """Also with eigenvalues that repeat, nearly repeat or are zero, and for one dimension."""
    rng = np.random.default_rng(3)
    spectra = [
        rng.random(40), [5, 5, 5, 1, 1, 0, 0], [1], [3, 3 - 1e-9, 2, 1e-3, 1e-7], np.ones(30), np.geomspace(1e9, 1e-3, 64),
        np.r_[np.full(20, 7.0), np.arange(20)],
    ]
    for spectrum in spectra:
        spectrum = np.sort(np.array(spectrum, float))[::-1]
        q = np.linalg.qr(rng.standard_normal((len(spectrum),) * 2))[0]
        matrix = (q * spectrum) @ q.T
        matrix = (matrix + matrix.T) / 2
        values, vectors = leading_components(matrix, 16)
        wanted = spectrum[spectrum > 1e-12 * spectrum[0]][:16]
        assert len(values) == len(wanted)
        np.testing.assert_allclose(values, wanted, rtol=1e-6, atol=1e-13 * spectrum[0])
        np.testing.assert_allclose(vectors.T @ vectors, np.eye(len(values)), atol=1e-12)
        assert np.abs(matrix @ vectors - vectors * values).max() < 1e-12 * spectrum[0]
        assert count_above(matrix, 0.5) == (np.linalg.eigvalsh(matrix) > 0.5).sum()


def test_whitened_vectors_equal_a_plain_computation(spark):
    rng = np.random.default_rng(4)
    x = np.floor(64 * rng.standard_normal((300, 6)) @ rng.standard_normal((6, 6))).astype(int) + 1_000_000
    rows = [(i, v.tolist(), 1) for i, v in enumerate(x)]
    odd = [(-1, None, 1), (-2, [1, None, 2, 3, 4, 5], 1), (-3, [1, 2], 1), (None, rows[0][1], 1), (5, rows[5][1], 1)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<long>, n int")
    got = whiten(table, components=4).collect()
    assert len(got) == 4 * 302
    exact = x.astype(object)
    covariance = np.cov(x.T, bias=True)
    values, vectors = np.linalg.eigh(covariance)
    for row in got:
        if row["vec_id"] is None:
            continue
        own = exact[row["vec_id"]]
        assert row["n"] == 300 and row["deviation"] == ((300 * own - exact.sum(axis=0)) ** 2).sum()
        direction, value = vectors[:, -row["component"]], values[-row["component"]]
        wanted = (x[row["vec_id"]] - x.mean(axis=0)) @ direction / np.sqrt(value)
        assert abs(row["whitened"]) == pytest.approx(abs(wanted), abs=1e-6)
        assert row["explained"] == pytest.approx(value / values.sum(), rel=1e-9)
        assert row["identity_error"] < 1e-9


def test_too_few_vectors_have_no_components(spark):
    schema = "vec_id long, embedding array<long>"
    assert whiten(spark.createDataFrame([], schema)).count() == 0
    assert whiten(spark.createDataFrame([(1, [1, 2]), (2, [1, 2])], schema)).count() == 0
    assert whiten(spark.createDataFrame([(1, [1, 2]), (2, [3, 2])], schema)).count() == 2
    huge = whiten(spark.createDataFrame([(i, [i * 10**12, 5]) for i in range(9)], schema)).collect()
    assert {r["deviation"] for r in huge if r["vec_id"] in (0, 8)} == {(36 * 10**12) ** 2}
