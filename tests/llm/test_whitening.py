import math

import numpy as np
import pytest

from broadsheet.llm.jobs import whitening_report
from broadsheet.llm.matrices import PackedArrays, pack
from broadsheet.llm.subspace import leading_eigenpairs
from broadsheet.llm.whitening import Whitening, scaled_squared_distance
from tests.llm.support import (
    embeddings,
    preserves_conflicting_columns,
    with_conflicting_columns,
)

SPECTRA = {
    "nearly flat": 16_000 + 1_200 * np.cos(np.linspace(0.3, 2.8, 64)),
    "two spikes": np.append([103_000, 34_000], np.linspace(17_600, 12_200, 62)),
    "slow decay": 1 / np.arange(1, 301) ** 0.5,
    "steep decay": 10.0 ** -np.arange(40),
    "one huge outlier": np.append(1e12, np.linspace(2, 1, 63)),
    "a constant coordinate": np.append(np.linspace(17_000, 15_000, 63), 0),
    "ties across the last one wanted": np.append(
        [5, 5, 4], np.append(np.full(40, 3), np.linspace(2, 1, 30))
    ),
    "a cluster wider than the block": np.append(
        1 + 1e-7 * np.arange(50)[::-1], np.linspace(0.9, 0, 70)
    ),
    "all equal": np.ones(50),
    "low rank": np.append([3, 2, 1], np.zeros(61)),
    "fewer dimensions than wanted": np.array([2, 1, 0.5]),
}


def solve_eigenpairs(spectrum):
    rotation = np.linalg.qr(
        np.random.default_rng(1).normal(size=(len(spectrum),) * 2)
    ).Q
    factor = rotation * np.sqrt(spectrum)
    block_widths = []

    def multiply(block):
        block_widths.append(block.shape[1])
        return factor @ (factor.T @ block)

    return (
        factor,
        block_widths,
        *leading_eigenpairs(multiply, len(spectrum), 8, 1e-16 * spectrum.sum()),
    )


@pytest.mark.parametrize("name", SPECTRA)
def test_eigenpairs_are_accurate_for_difficult_spectra(name):
    factor, _, eigenvalues, eigenvectors = solve_eigenpairs(SPECTRA[name])
    assert eigenvalues == pytest.approx(
        [value for value in SPECTRA[name][:8] if value], rel=1e-9
    )
    assert eigenvectors.T @ eigenvectors == pytest.approx(
        np.eye(len(eigenvalues)), abs=1e-13
    )
    assert (
        abs(factor @ (factor.T @ eigenvectors) - eigenvectors * eigenvalues).max()
        <= 1e-12 * eigenvalues[0]
    )


def test_filter_bounds_pass_count_and_block_width_on_flat_spectrum():
    spectrum = SPECTRA["nearly flat"]
    _, block_widths, *_ = solve_eigenpairs(spectrum)
    unfiltered_passes = math.log(1e-13) / math.log(spectrum[24] / spectrum[7])
    assert len(block_widths) < 45 < unfiltered_passes / 10 and max(block_widths) == 25


def test_report_matches_dense_eigendecomposition(spark, folder, vectors):
    x = (
        np.floor(1024 * np.array([vector for _, vector, _ in vectors])).astype(np.int64)
        + 100_000
    )
    centred = x - x.mean(axis=0)
    eigenvalues, components = np.linalg.eigh(centred.T @ centred / len(x))
    expected = centred @ components[:, :-9:-1] / np.sqrt(eigenvalues[:-9:-1])

    report = (
        whitening_report(spark, folder)
        .toArrow()
        .sort_by([("vec_id", "ascending"), ("component", "ascending")])
    )
    actual = {
        name: np.array(report[name].to_pylist()).reshape(len(x), 8)
        for name in report.column_names
    }
    assert actual["vec_id"][:, 0].tolist() == [vec_id for vec_id, *_ in vectors]
    assert (actual["component"] == np.arange(1, 9)).all() and (
        actual["n"] == len(x)
    ).all()
    assert (
        actual["deviation"].T == np.square(len(x) * x - x.sum(axis=0)).sum(axis=1)
    ).all()
    assert actual["whitened"] == pytest.approx(
        expected * np.sign(expected[0] * actual["whitened"][0]), abs=1e-9
    )
    assert actual["explained"][0] == pytest.approx(
        eigenvalues[:-9:-1] / eigenvalues.sum(), rel=1e-12
    )
    assert actual["identity_error"].max() < 1e-12


def test_invalid_vectors_are_excluded_from_fit_and_map_to_null(spark, tmp_path):
    valid_rows = [
        (n % 20, vector)
        for n, vector in enumerate(
            np.random.default_rng(2).normal(1e6, 1, (40, 3)).tolist()
        )
    ]
    invalid_vectors = [
        None,
        [],
        [1.0, None, 2.0],
        [math.nan, 0.0, 0.0],
        [0.0, -math.inf, 0.0],
        [1.0],
        [1.0] * 50_000,
    ]
    df = with_conflicting_columns(
        embeddings(
            spark,
            [
                *valid_rows,
                *valid_rows[:5],
                *((None, vector) for vector in invalid_vectors),
            ],
            5,
        )
    )
    Whitening.fit(df).save(spark, str(tmp_path / "model"))
    model = Whitening.load(spark, str(tmp_path / "model"))
    actual = model.apply(df).collect()
    whitened = np.array([row.whitened for row in actual if row.vec_id is not None])
    assert (
        model.n == 45
        and model.explained.sum() == pytest.approx(1)
        and preserves_conflicting_columns(actual)
    )
    assert whitened.T @ whitened / 45 == pytest.approx(np.eye(3), abs=1e-9)
    assert [row.whitened for row in actual if row.vec_id is None] == [None] * len(
        invalid_vectors
    )


@pytest.mark.parametrize(
    ("rows", "n_components"),
    [
        ([], 0),
        ([None], 0),
        ([[0.1, 0.7]], 0),
        ([[0.1, 0.7]] * 7, 0),
        ([[0.0] * 30, [0.5] * 30, [2.0] * 30, None], 1),
    ],
)
def test_drops_zero_variance_components(spark, tmp_path, rows, n_components):
    embeddings(spark, enumerate(rows)).write.parquet(
        str(tmp_path / "embeddings.parquet")
    )
    report = whitening_report(spark, str(tmp_path)).collect()
    assert len(report) == 3 * n_components and all(
        row.explained == pytest.approx(1) for row in report
    )
    assert (
        len(Whitening.fit(embeddings(spark, enumerate(rows))).variances) == n_components
    )


@pytest.mark.parametrize(
    ("n", "entry"), [(7, 100), (10**11, 100_300), (3, 2**55), (10**11, 2**62)]
)
def test_deviations_are_exact_beyond_64_bits(spark, n, entry):
    vector = [entry, -entry]
    sums = [100_000 * n + 5, -3]
    expected = sum((n * x - total) ** 2 for x, total in zip(vector, sums))
    (actual,) = (
        spark.createDataFrame([(vector,)], "x array<long>")
        .select(scaled_squared_distance("x", n, sums))
        .first()
    )
    assert actual == (expected if expected < 10**38 else None)


def test_tree_aggregation_combines_partial_sums(spark):
    df = spark.createDataFrame(
        [(pack(np.array([n, 1])),) for n in range(7)], "array binary"
    ).repartition(11)
    assert PackedArrays(df, fan_in=3).total(np.square).tolist() == [91, 7]
