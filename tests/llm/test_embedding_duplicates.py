from __future__ import annotations

import math
from itertools import permutations

import numpy as np
import pytest

from riskloom.llm.cap_filters import CapFilters, list_decode
from riskloom.llm.embedding_duplicates import CosineSettings, group_similar_vectors
from tests.llm.samples import to_multiset, create_test_df, find_connected_components

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def rotate_vectors(unit_vectors, cosine, rng):
    orthogonal = rng.normal(size=unit_vectors.shape)
    orthogonal -= (orthogonal * unit_vectors).sum(axis=-1, keepdims=True) * unit_vectors
    return cosine * unit_vectors + math.sqrt(
        1 - cosine**2
    ) * orthogonal / np.linalg.norm(orthogonal, axis=-1, keepdims=True)


def generate_unit_vectors(rng, count, dimension):
    vectors = rng.normal(size=(count, dimension))
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def brute_force_embedding_duplicates(rows):
    def normalize_if_valid(vec_id, vector):
        if (
            vec_id is not None
            and vector
            and None not in vector
            and np.isfinite(vector).all()
            and any(vector)
        ):
            return np.array(vector) / math.hypot(*vector)

    unit_vectors = {
        index: normalized
        for index, row in enumerate(rows)
        if (normalized := normalize_if_valid(*row)) is not None
    }
    edges = [
        (i, j)
        for (i, a), (j, b) in permutations(unit_vectors.items(), 2)
        if len(a) == len(b) and a @ b >= 0.9
    ]
    root_by_id = find_connected_components(
        {row[0] for row in rows} - {None}, [(rows[i][0], rows[j][0]) for i, j in edges]
    )
    neighbor_counts = np.bincount([i for i, _ in edges], minlength=len(rows))
    return [
        (vec_id, count, root_by_id.get(vec_id), root_by_id.get(vec_id) == vec_id)
        for (vec_id, _), count in zip(rows, neighbor_counts)
    ]


def test_list_decode_returns_exactly_the_filters_meeting_threshold():
    scores = np.random.default_rng(0).normal(size=(50, 3, 7))
    sums = (
        scores[:, 0, :, None, None]
        + scores[:, 1, None, :, None]
        + scores[:, 2, None, None, :]
    )
    assert set(zip(*list_decode(scores, 3.0))) == set(
        zip(*np.nonzero(sums.reshape(50, -1) >= 3.0))
    )


@pytest.mark.parametrize(
    ("table_rows", "dimension"), [(1000, 3), (50_000, 64), (10**8, 256)]
)
def test_pairs_at_similarity_threshold_share_a_filter(table_rows, dimension):
    rng = np.random.default_rng(1)
    filters = CapFilters.design(table_rows, 64, 0.9, 1e-4)
    unit_vectors = generate_unit_vectors(rng, 1000, dimension)
    decoded = map(
        filters.passed_by, (unit_vectors, rotate_vectors(unit_vectors, 0.9, rng))
    )
    left, right = (
        np.split(filter_ids, offsets[1:-1]) for filter_ids, offsets in decoded
    )
    assert np.mean([bool(set(a) & set(b)) for a, b in zip(left, right)]) >= 0.995


def test_grouping_matches_brute_force_with_split_buckets_and_edge_cases(
    spark, no_broadcasts
):
    rng = np.random.default_rng(2)
    base = generate_unit_vectors(rng, 60, 32)
    chain = [base[0]]
    for _ in range(12):
        chain.append(rotate_vectors(chain[-1], 0.92, rng))
    cluster = rotate_vectors(np.tile(base[1], (60, 1)), 0.955, rng)
    near_threshold = [
        *5 * rotate_vectors(base[:20], 0.9001, rng),
        *rotate_vectors(base[20:40], 0.8999, rng),
    ]
    vectors = [*base, *chain, *cluster, *[base[2]] * 70, *near_threshold]
    rows = [
        (int(vec_id), vector.tolist())
        for vec_id, vector in zip(rng.permutation(len(vectors)), vectors)
    ]
    edge_cases = [
        None,
        [],
        [0.0, 0.0],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
        [1.0],
        [2.0],
        [-1.0],
    ]
    rows += list(enumerate([*edge_cases, [1e300, 1e300], [1e-300, 1e-300]], 1000))
    rows += [
        (None, base[3].tolist()),
        (2000, base[50].tolist()),
        (2000, base[51].tolist()),
    ]
    rows += [(2001, [1.0, 2.0, 3.0])] * 2
    actual_df = group_similar_vectors(
        create_test_df(spark, rows, VECTORS_SCHEMA),
        CosineSettings(block_rows=16, miss_rate=1e-6),
    )
    assert to_multiset(actual_df) == to_multiset(brute_force_embedding_duplicates(rows))


def test_empty_input(spark):
    assert (
        group_similar_vectors(create_test_df(spark, [], VECTORS_SCHEMA)).collect() == []
    )
