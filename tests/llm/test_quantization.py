import hashlib
import math
import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from broadsheet.llm import lloyd
from broadsheet.llm.jobs import vector_code_report
from broadsheet.llm.quantization import ProductQuantizer, compress_vectors
from tests.llm.support import (
    embeddings,
    preserves_conflicting_columns,
    with_conflicting_columns,
)


def reference_nearest(points, centroids):
    distances = np.square(points[:, None].astype(np.int64) - centroids).sum(axis=2)
    return distances.argmin(axis=1), distances.min(axis=1)


def reference_quantize(
    ordered_vectors, n_subspaces=4, n_centroids=256, n_iterations=4, scale=1024
):
    """Return product quantization codes, errors and codebooks using exhaustive nearest-centroid search."""
    codes, errors, codebooks = [], 0, []
    for points in np.hsplit(
        np.floor(scale * np.array(ordered_vectors)).astype(np.int64), n_subspaces
    ):
        centroids = points[:n_centroids].copy()
        for _ in range(n_iterations):
            assignments, _ = reference_nearest(points, centroids)
            for cluster in set(assignments):
                centroids[cluster] = (
                    points[assignments == cluster].sum(axis=0)
                    // (assignments == cluster).sum()
                )
        assignments, distances = reference_nearest(points, centroids)
        codes = [*codes, assignments.tolist()]
        errors = errors + distances
        codebooks = [*codebooks, centroids.tolist()]
    return list(map(bytes, zip(*codes))), errors.tolist(), codebooks


def expected_report(ordered_rows) -> Counter:
    ids, vectors, labels = zip(*ordered_rows)
    codes, errors, codebooks = reference_quantize(vectors)
    digest = hashlib.sha256(
        ",".join(map(str, np.ravel(codebooks))).encode()
    ).hexdigest()
    error_by_label = {
        label: sum(
            error for error, row_label in zip(errors, labels) if row_label == label
        )
        for label in set(labels)
    }
    rows = zip(ids, codes, errors, labels)
    return Counter(
        (vec_id, code.hex(), error, error_by_label[label], digest)
        for vec_id, code, error, label in rows
    )


@settings(max_examples=300, deadline=None)
@given(st.integers(0, 10**6), st.sampled_from([1, 10**8 + 1]), st.floats(0, 1))
def test_incremental_reassignment_matches_full_scan_including_ties(
    seed, scale, moved_fraction
):
    rng = np.random.default_rng(seed)
    points, old_centroids, new_centroids = (
        rng.integers(-2, 3, (n, 2)) * scale + rng.integers(2, size=(n, 2))
        for n in (40, 9, 9)
    )
    moved = rng.random(9) < moved_fraction
    new_centroids[~moved] = old_centroids[~moved]
    actual = lloyd.reassign(
        points, new_centroids, moved, *lloyd.nearest(points, old_centroids)
    )
    assert np.array_equal(actual, reference_nearest(points, new_centroids))


def test_points_with_unchanged_centroid_are_compared_only_to_moved_centroids(
    monkeypatch,
):
    points = np.random.default_rng(0).integers(1000, size=(500, 3))
    codes, distances = lloyd.nearest(points, points[:50])
    moved, call_sizes = np.arange(50) < 2, []
    monkeypatch.setattr(
        lloyd,
        "nearest",
        lambda a, b: call_sizes.append((len(a), len(b))) or reference_nearest(a, b),
    )
    lloyd.reassign(points, points[:50] + moved[:, None], moved, codes, distances)
    assert sorted(call_sizes) == [((codes < 2).sum(), 50), ((codes >= 2).sum(), 2)]


def test_report_matches_reference(spark, folder, vectors):
    assert Counter(
        map(tuple, vector_code_report(spark, folder).collect())
    ) == expected_report(vectors)


def test_report_handles_edge_case_rows(spark, tmp_path, as_if_large):
    rng = random.Random(4)
    random_rows = sorted(
        (n // 2, [rng.randint(-3, 3) / 700 for _ in range(8)]) for n in range(-20, 280)
    )
    valid_rows = [
        (*row, rng.choice([None, 1, 1, 2]))
        for row in [*random_rows, *[random_rows[-1]] * 150, (None, [0.5] * 8)]
    ]
    invalid_vectors = [
        None,
        [],
        [None] * 8,
        [math.nan] * 8,
        [0.0] * 7 + [math.inf],
        [0.0] * 50_000,
    ]
    embeddings(
        spark, valid_rows + [(-99, vector, 1) for vector in invalid_vectors], 7
    ).write.parquet(f"{tmp_path}/embeddings.parquet")
    assert Counter(
        map(tuple, vector_code_report(spark, str(tmp_path)).collect())
    ) == expected_report(valid_rows)


@pytest.mark.parametrize(
    ("rounds", "spread", "partitions"), [(0, 1, 1), (12, 1, 5), (3, 1e5, 2)]
)
def test_compression_matches_reference_across_iteration_counts(
    spark, rounds, spread, partitions
):
    input_vectors = (
        np.random.default_rng(rounds).normal(0, spread, (20_000, 6)).tolist()
    )
    compression = compress_vectors(
        embeddings(spark, enumerate(input_vectors), partitions), 2, 16, rounds, scale=30
    )
    _, codes, errors = zip(
        *sorted(compression.rows.select("vec_id", "code", "error").collect())
    )
    assert (
        list(codes),
        list(errors),
        compression.quantizer.codebooks.tolist(),
    ) == reference_quantize(input_vectors, 2, 16, rounds, 30)


def test_small_input_round_trips_losslessly_through_saved_quantizer(spark, tmp_path):
    input_vectors = [[0.5, -0.25, 1.0, 0.0, 2.0], [0.0, 0.125, -1.0, 3.0, 2.0], None]
    vectors_df = with_conflicting_columns(embeddings(spark, enumerate(input_vectors)))
    compression = compress_vectors(vectors_df)
    compression.quantizer.save(spark, str(tmp_path / "model"))
    quantizer = ProductQuantizer.load(spark, str(tmp_path / "model"))
    decoded = sorted(quantizer.decode(quantizer.encode(vectors_df)).collect())
    assert [row.embedding for row in decoded] == input_vectors and [
        row.error for row in decoded
    ] == [0, 0, None]
    encoded = sorted(compression.rows.collect())
    assert (
        [row.code for row in encoded]
        == [row.code for row in decoded[:2]]
        == [b"\0\0\0\0", b"\1\1\0\0"]
    )
    assert (
        preserves_conflicting_columns(encoded + decoded)
        and "embedding" not in compression.rows.columns
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, [math.nan])]])
def test_report_is_empty_without_valid_vectors(spark, tmp_path, rows):
    embeddings(spark, rows).write.parquet(str(tmp_path / "embeddings.parquet"))
    assert vector_code_report(spark, str(tmp_path)).collect() == []


def test_raises_when_quantization_error_overflows_64_bits(spark):
    with pytest.raises(OverflowError, match="64 bits"):
        compress_vectors(embeddings(spark, [(1, [1e30] * 4)]))
