from __future__ import annotations

import random
from itertools import combinations, pairwise

import numpy as np
import pytest

from riskloom.llm.arrays import GOLDEN_RATIO_64, mix64
from riskloom.llm.components import connected_components
from riskloom.llm.near_duplicates import (
    MinHashSettings,
    drop_near_duplicates,
    group_near_duplicates,
)
from riskloom.llm.queries import near_duplicate_documents
from riskloom.llm.superminhash import compute_signatures
from riskloom.llm.tables import read_table
from tests.llm.samples import (
    to_multiset,
    apply_random_edits,
    create_test_df,
    make_edge_case_documents,
    generate_text,
    find_connected_components,
)


def brute_force_near_duplicates(rows, shingle_size):
    def get_shingles(text):
        words = (text or "").encode().lower().split()
        starts = range(max(len(words) - shingle_size + 1, bool(words)))
        return {tuple(words[start : start + shingle_size]) for start in starts}

    shingle_sets = [(doc_id, get_shingles(text)) for doc_id, text in rows]
    candidates = [
        (doc_id, shingles)
        for doc_id, shingles in shingle_sets
        if shingles and doc_id is not None
    ]
    edges = [
        (i, j)
        for (i, a), (j, b) in combinations(candidates, 2)
        if 180 * len(a & b) >= 80 * (len(a) + len(b))
    ]
    component_ids = find_connected_components(
        {doc_id for doc_id, _ in shingle_sets} - {None}, edges
    )
    return [
        (
            doc_id,
            len(shingles),
            component_ids.get(doc_id),
            component_ids.get(doc_id) == doc_id,
        )
        for doc_id, shingles in shingle_sets
    ]


def test_query_matches_brute_force(spark, small_dir):
    rows = read_table(spark, small_dir, "documents").select("doc_id", "text").collect()
    assert to_multiset(near_duplicate_documents(spark, small_dir)) == to_multiset(
        brute_force_near_duplicates(rows, 4)
    )


def test_bucket_splitting_preserves_matches_near_threshold(spark, no_broadcasts):
    texts = [
        apply_random_edits(generate_text(1, 150), seed, 1 + seed % 4)
        for seed in range(150)
    ] + [generate_text(2, 50)] * 80
    texts.append(generate_text(3, 100))
    for seed in range(30):
        texts.append(apply_random_edits(texts[-1], seed, 2))
    texts += [
        "a b c d e f g h",
        "A b c d e f g h i",
        "a b c d e f g",
        "x y",
        "X\ty",
        "y x",
    ]
    random.Random(0).shuffle(texts)
    rows = list(enumerate(texts)) + make_edge_case_documents()
    groups_df = group_near_duplicates(
        create_test_df(spark, rows), MinHashSettings(block_rows=16, block_shingles=700)
    )
    assert to_multiset(groups_df) == to_multiset(brute_force_near_duplicates(rows, 5))


def test_deduplication_keeps_one_row_per_group_and_all_columns(spark):
    text = generate_text(1, 200)
    docs_df = create_test_df(
        spark,
        [
            (2, text),
            (1, apply_random_edits(text, 1, 1)),
            (3, "x"),
            (3, "x"),
            (4, None),
            (5, None),
            (None, text),
        ],
    )
    docs_df = docs_df.select(*reversed(docs_df.columns))
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert to_multiset(deduplicated_df.select("doc_id", "kept")) == to_multiset(
        (doc_id, "extra") for doc_id in (1, 3, 4, 5, None)
    )


def test_handles_empty_input(spark):
    assert drop_near_duplicates(create_test_df(spark, [])).count() == 0


def test_early_stopping_matches_full_permutation_signatures():
    num_slots, set_sizes = 20, [1, 3, 0, 40, 400]
    elements = np.random.default_rng(0).integers(0, 2**64, sum(set_sizes), np.uint64)
    offsets = np.cumsum([0, *set_sizes])
    for signature, (start, end) in zip(
        compute_signatures(elements, offsets, num_slots), pairwise(offsets)
    ):
        min_hashes = [2**64 - 1] * num_slots
        for element in elements[start:end]:
            permutation = list(range(num_slots))
            for rank, draw in enumerate(
                mix64(
                    element
                    + GOLDEN_RATIO_64 * np.arange(1, num_slots + 1, dtype=np.uint64)
                ).tolist()
            ):
                swap_index = rank + ((draw >> 32) * (num_slots - rank) >> 32)
                permutation[rank], permutation[swap_index] = (
                    permutation[swap_index],
                    permutation[rank],
                )
                min_hashes[permutation[rank]] = min(
                    min_hashes[permutation[rank]], (rank << 32) + draw % 2**32
                )
        assert signature.tolist() == [value % 2**16 for value in min_hashes]


def test_jaccard_estimates_are_unbiased_with_lower_variance_than_minhash():
    num_pairs, num_slots = 1500, 160
    unions = np.random.default_rng(1).integers(0, 2**64, (num_pairs, 40), np.uint64)
    offsets = np.arange(num_pairs + 1) * 30
    left, right = (
        compute_signatures(subsets.ravel(), offsets, num_slots)
        for subsets in (unions[:, :30], unions[:, 10:])
    )
    estimates = (left == right).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.5, abs=0.005)
    assert estimates.var() < 0.7 * 0.25 / num_slots


def test_connected_components_on_path_and_star_graphs(spark):
    shuffled_nodes = random.Random(0).sample(range(1000, 1300), 300)
    edges = [
        *pairwise(range(200)),
        *pairwise(shuffled_nodes),
        *((9999, leaf) for leaf in range(2000, 2500)),
        (7, 7),
        (1, 0),
    ]
    random.Random(1).shuffle(edges)
    component_ids = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    components_df = connected_components(spark.createDataFrame(edges, "a long, b long"))
    assert to_multiset(components_df) == to_multiset(
        (node, root) for node, root in component_ids.items() if node != root
    )
