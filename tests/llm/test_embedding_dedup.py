"""Tests for embedding deduplication, validated against all-pairs cosine similarity."""

from math import acos, cos, inf, nan, pi, sin

import numpy as np
import pyarrow as pa
import pytest

from quotemill.llm.embedding_dedup import (
    SKETCH_BITS,
    Hyperplanes,
    max_hamming_distance,
    similar_vector_groups,
)
from tests.llm.brute_force import find_similar_vectors
from tests.llm.corpora import make_df, count_rows


def collect_vector_groups(spark, rows, **options):
    df = make_df(spark, rows, vec_id=pa.int64(), embedding=pa.list_(pa.float64()))
    return count_rows(similar_vector_groups(df, **options))


def test_finds_dense_sparse_and_chained_clusters_with_small_tiles(spark, tiny_tasks):
    rng = np.random.default_rng(1)
    dense_center, sparse_center = rng.normal(size=(2, 24))
    angle = acos(0.901)
    vectors = [
        *(dense_center + rng.normal(0, 0.05, (200, 24))),
        *(dense_center + rng.normal(0, 0.4, (30, 24))),
        *(sparse_center + rng.normal(0, 0.3, (80, 24))),
        *[sparse_center, sparse_center, sparse_center, 5 * sparse_center],
        *rng.normal(size=(100, 24)),
        *([cos(step * angle), sin(step * angle), 0] for step in range(8)),
        [0, 0, 1],
        [sin(-acos(0.899)) * 0.6, sin(-acos(0.899)) * 0.8, 0.899],
    ]
    ids = rng.permutation(len(vectors)).tolist()
    rows = [(vec_id, list(map(float, vector))) for vec_id, vector in zip(ids, vectors)]
    assert collect_vector_groups(spark, rows, chunk_rows=40) == count_rows(
        find_similar_vectors(rows)
    )


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, nan],
        [1.0, inf],
        [-inf, 1.0],
    ]
    rows = list(
        enumerate(
            2 * invalid_vectors + [[1e300, 1e300], [1e-300, 1e-300], [1.0, 1.0, 0.0]]
        )
    )
    rows += [(50, [3.0, 3.0]), (60, [1.0] * 5000), (61, [2.0] * 5000)]
    duplicate_id_rows = [
        (50, [3.0, 3.0]),
        (50, [-1.0, 1.0]),
        (None, [1.0, 1.0]),
        (None, None),
    ]
    expected = [
        *find_similar_vectors(rows),
        (None, 0, None, True),
        (None, 0, None, True),
    ]
    assert collect_vector_groups(spark, rows + duplicate_id_rows) == count_rows(
        expected
    )


def test_handles_empty_table(spark):
    assert not collect_vector_groups(spark, [])


def make_pairs_with_cosine(cosine, n_pairs):
    base, orthogonal = np.random.default_rng(2).normal(size=(2, n_pairs, 64))
    base /= np.linalg.norm(base, axis=1, keepdims=True)
    orthogonal -= (orthogonal * base).sum(axis=1, keepdims=True) * base
    orthogonal /= np.linalg.norm(orthogonal, axis=1, keepdims=True)
    return base, cosine * base + sin(acos(cosine)) * orthogonal


def test_near_threshold_pairs_are_counted_once_across_passes(spark):
    rows = list(enumerate(np.concatenate(make_pairs_with_cosine(0.9001, 300)).tolist()))
    expected = [(x, 1, x % 300, x < 300) for x in range(600)]
    assert collect_vector_groups(
        spark, rows, recall=1 - 1e-7, tables_per_pass=12
    ) == count_rows(expected)


@pytest.mark.parametrize(("risk", "least", "most"), [(0.05, 0.01, 0.06), (1e-6, 0, 0)])
def test_sketch_false_negative_rate_is_bounded_at_threshold(risk, least, most):
    signs_a, signs_b = map(
        Hyperplanes(tables=2, bits=8).signs, make_pairs_with_cosine(0.9, 3000)
    )
    hamming_distances = (signs_a != signs_b)[:, :SKETCH_BITS].sum(axis=1)
    assert least <= (hamming_distances > max_hamming_distance(0.9, risk)).mean() <= most


@pytest.mark.parametrize("n_vectors", [100, 10**9])
def test_sketch_encodes_buckets_of_first_lsh_tables(n_vectors):
    hyperplanes, (vectors, _) = Hyperplanes.sized_for(
        n_vectors, 0.9, 0.999
    ), make_pairs_with_cosine(0.9, 20)
    sketch_codes = hyperplanes.codes(hyperplanes.signs(vectors)[:, :SKETCH_BITS])
    n_sketch_tables = SKETCH_BITS // hyperplanes.bits
    assert np.array_equal(
        sketch_codes, hyperplanes.buckets(vectors)[:, :n_sketch_tables]
    )


@pytest.mark.parametrize("n_vectors", [100, 10**6])
def test_lsh_tables_meet_target_recall_at_threshold(n_vectors):
    vectors_a, vectors_b = make_pairs_with_cosine(0.9, 3000)
    hyperplanes = Hyperplanes.sized_for(n_vectors, 0.9, recall=0.95)
    collisions = hyperplanes.buckets(vectors_a) == hyperplanes.buckets(vectors_b)
    assert collisions.any(axis=1).mean() > 0.93
    assert collisions.mean() == pytest.approx(
        (1 - acos(0.9) / pi) ** hyperplanes.bits, rel=0.1
    )
