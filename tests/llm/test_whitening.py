import numpy as np
import pytest

from shelftrace.llm import whitening
from shelftrace.llm.feast import InertiaCounter, compute_interval_eigenpairs
from shelftrace.llm.whitening import fit_whitening, identity_error, whiten
from tests.support import make_df

SCHEMA = "vec_id long, embedding array<double>"
SPECTRA = {
    "flat": np.linspace(1.3, 1, 64),
    "steep": 0.5 ** np.arange(30),
    "one outlier": np.r_[1e7, np.linspace(2, 1, 40)],
    "ties": np.repeat([5, 3, 3 - 1e-9, 1], [3, 12, 10, 15]),
    "all tied": np.ones(30),
    "low rank": np.r_[4, 3, 2, np.zeros(27)],
    "single": np.ones(1),
    "power law": 1 / np.arange(1, 201),
}


def make_matrix_with_spectrum(spectrum: np.ndarray, rotate: bool = True) -> np.ndarray:
    basis, _ = np.linalg.qr(np.random.default_rng(1).normal(size=[len(spectrum)] * 2))
    basis = basis if rotate else np.eye(len(spectrum))
    matrix = (basis * spectrum / spectrum.sum()) @ basis.T
    return (matrix + matrix.T) / 2


@pytest.mark.parametrize("is_turned", [False, True])
@pytest.mark.parametrize("name", SPECTRA)
def test_intervals_cover_all_leading_eigenpairs(name, is_turned):
    matrix = make_matrix_with_spectrum(SPECTRA[name], is_turned)
    expected = SPECTRA[name] / SPECTRA[name].sum()
    eigenpairs = [
        compute_interval_eigenpairs(matrix, interval)
        for interval in InertiaCounter(matrix).intervals(20)
    ]
    eigvals, eigvecs = map(np.concatenate, zip(*eigenpairs))
    assert (
        min(20, np.count_nonzero(expected))
        <= len(eigvals)
        <= np.count_nonzero(expected)
    )
    assert sorted(eigvals, reverse=True) == pytest.approx(
        expected[: len(eigvals)], 1e-8
    )
    assert np.abs(eigvecs @ matrix - eigvals[:, None] * eigvecs).max() < 1e-13
    assert np.abs(eigvecs @ eigvecs.T - np.eye(len(eigvals))).max() < 1e-6


def test_inertia_counts_eigenvalues_above_each_shift():
    matrix = make_matrix_with_spectrum(SPECTRA["ties"])
    shifts = np.linspace(-0.01, 0.06, 200)
    expected = (np.linalg.eigvalsh(matrix)[:, None] > shifts).sum(axis=0)
    assert (InertiaCounter(matrix).above(shifts) == expected).all()


def test_subspace_size_is_bounded_and_missing_eigenpair_raises():
    matrix = make_matrix_with_spectrum(SPECTRA["power law"])
    intervals = list(InertiaCounter(matrix).intervals(32))
    assert max(interval.nearby for interval in intervals) <= 20
    with pytest.raises(ArithmeticError):
        compute_interval_eigenpairs(matrix[:20, :20], intervals[0])


def test_whitening_matches_numpy_with_large_offset_and_invalid_rows(spread):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(300, 12)) @ rng.normal(size=(12, 12)) + 1e8
    vectors[:100] = vectors[0]
    invalid = [
        None,
        [],
        [1.0],
        [1.0] * 13,
        *([1.0] * 11 + [x] for x in (None, np.nan, -np.inf)),
    ]
    rows = [*enumerate(vectors.tolist()), *((None, vector) for vector in invalid)]
    df = (
        make_df(spread, SCHEMA, rows)
        .repartition(5)
        .selectExpr("*", "1 whitened", "2 count")
    )
    model = fit_whitening(df, 10)

    variances, eigvecs = np.linalg.eigh(np.cov(vectors.T, bias=True))
    assert model.count == 300
    assert model.explained == pytest.approx(variances[:1:-1] / variances.sum(), 1e-9)
    eigvecs = (
        eigvecs[:, :1:-1]
        * np.sign(eigvecs[np.abs(eigvecs).argmax(0), range(12)])[:1:-1]
    )
    expected = (vectors - vectors.mean(0)) @ eigvecs / np.sqrt(variances[:1:-1])

    whitened_df = whiten(df, model)
    assert whitened_df.columns == df.columns and identity_error(whitened_df) < 1e-9
    actual = [row.whitened for row in whitened_df.orderBy("vec_id").collect()]
    assert actual[: len(invalid)] == [None] * len(invalid)
    assert np.abs(np.array(actual[len(invalid) :]) - expected).max() < 1e-5


@pytest.mark.parametrize(
    "vectors, expected",
    [
        ([], []),
        ([None, []], [None, None]),
        ([[0.1, 2.3]] * 3, [[]] * 3),
        ([[0.0, 5.0], [2.0, 5.0]], [[-1.0], [1.0]]),
    ],
)
def test_drops_zero_variance_components(spark, vectors, expected):
    df = make_df(spark, SCHEMA, enumerate(vectors))
    actual = [row.whitened for row in whiten(df, fit_whitening(df, 32)).collect()]
    assert [vector and np.round(vector, 9).tolist() for vector in actual] == expected


def test_rejects_vectors_exceeding_max_dimensions(spark, monkeypatch):
    monkeypatch.setattr(whitening, "MAX_DIMENSIONS", 2)
    with pytest.raises(ValueError, match="3 entries"):
        fit_whitening(make_df(spark, SCHEMA, [(1, [1.0, 2.0, 3.0])]), 2)
