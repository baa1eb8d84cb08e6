from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from riskloom.llm import repeats as operator
from riskloom.llm.burrows_wheeler import build_lcp_array, build_cyclic_suffix_array
from riskloom.llm.queries import repeated_substrings
from riskloom.llm.repeats import _find_repeated_spans, remove_repeats
from riskloom.llm.tables import read_table
from tests.llm.samples import (
    to_multiset,
    apply_random_edits,
    create_test_df,
    make_edge_case_documents,
    generate_text,
)


def brute_force_repeats(rows, window_size):
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    counts = Counter(
        text[start : start + window_size]
        for _, text in texts
        for start in range(len(text) - window_size + 1)
    )
    for doc_id, text in texts:
        repeat_mask = bytearray(len(text))
        for start in range(len(text) - window_size + 1):
            if counts[text[start : start + window_size]] > 1:
                repeat_mask[start : start + window_size] = b"\1" * window_size
        retained_bytes = bytes(
            byte for byte, is_repeated in zip(text, repeat_mask) if not is_repeated
        )
        yield doc_id, len(text), tuple(
            match.span() for match in re.finditer(b"\1+", repeat_mask)
        ), retained_bytes


def found(spark, rows, **options):
    result = remove_repeats(create_test_df(spark, rows), **options).collect()
    return to_multiset(
        (row.doc_id, row.n_bytes, tuple(map(tuple, row.removed)), bytes(row.kept))
        for row in result
    )


@settings(deadline=None)
@given(st.text("ab\0", min_size=1, max_size=40), st.integers(1, 4), st.integers(1, 30))
def test_lcp_array_is_exact_up_to_limit(pattern, num_repeats, limit):
    text = pattern.encode() * num_repeats
    data = np.frombuffer(text, np.uint8)
    suffix_array = build_cyclic_suffix_array(data, limit)
    prefixes = [(text * (limit + 1))[start : start + limit] for start in suffix_array]
    assert prefixes == sorted(prefixes)
    expected = [
        len(os.path.commonprefix(pair)) for pair in zip([b"", *prefixes], prefixes)
    ]
    assert build_lcp_array(data[suffix_array - 1], limit).tolist() == expected


def test_query_matches_brute_force(spark, small_dir):
    rows = read_table(spark, small_dir, "documents").select("doc_id", "text").collect()
    expected = [
        (
            doc_id,
            size,
            size - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for doc_id, size, spans, retained_bytes in brute_force_repeats(rows, 200)
    ]
    assert to_multiset(repeated_substrings(spark, small_dir)) == to_multiset(expected)


def test_handles_boundary_lengths_overlaps_and_edge_cases(spark):
    a, b, c, d = (
        "".join(random.Random(seed).choices("abcdefgh", k=200)) for seed in range(4)
    )
    texts = [
        f"1{a}2",
        f"3{a}4",
        f"5{b[1:]}6",
        f"7{b[1:]}8",
        a + c,
        f"é{c}è",
        f"©{c}é",
        d[:100],
        d[100:],
        d,
    ]
    texts += [
        "x" * 200,
        "y" * 201,
        "xyz" * 67,
        "uvw" * 68,
        "z" * 70_000,
        generate_text(1, 300),
        apply_random_edits(generate_text(1, 300), 1, 3),
    ]
    rows = (
        list(enumerate(texts))
        + make_edge_case_documents()
        + [(50, generate_text(9010, 120_000)[30_000:110_000])]
    )
    assert found(spark, rows) == to_multiset(brute_force_repeats(rows, 200))


def test_splitting_oversized_shards_finds_all_repeats(spark, no_broadcasts):
    rng = random.Random(0)
    shared_line = generate_text(7, 8)

    def generate_noise():
        return "".join(rng.choices("ab", k=rng.randint(0, 60)))

    rows = [
        (n, generate_noise() + shared_line[: rng.randint(20, 60)] + generate_noise())
        for n in range(400)
    ]
    assert found(spark, rows, min_bytes=40, max_shard_bytes=300) == to_multiset(
        brute_force_repeats(rows, 40)
    )


def test_duplicate_excerpts_in_oversized_shards_get_merged_spans(spark):
    rng = random.Random(1)
    passage = "".join(rng.choices("abcdefgh", k=120))
    texts = [passage] * 200 + [
        f"{passage[:i]}#{passage[i + 1 :]}" for i in range(len(passage))
    ]
    content_df = create_test_df(spark, list(enumerate(texts))).selectExpr(
        "doc_id as row_id",
        "xxhash64(text) as row_hash",
        "cast(text as binary) as content",
        "1 as copies",
    )
    unsplit_count, split_count = (
        _find_repeated_spans(content_df, 40, [13, 40], limit)
        .filter("row_id < 200")
        .count()
        for limit in (10**6, 300)
    )
    assert 200 <= split_count == unsplit_count


def test_near_duplicates_are_not_over_fragmented(spark, monkeypatch):
    """Use synthetic near-duplicates: one random passage with a different number inserted into each copy."""
    passage = "".join(random.Random(2).choices("abcdefgh", k=600))
    rows = [(n, f"{passage[:n]}<{n}>{passage[n:]}") for n in range(600)]
    excerpt_counts = []
    original_materialize = operator.materialize

    def materialize_and_count(df):
        materialized_df = original_materialize(df)
        if "owner_id" in materialized_df.columns:
            excerpt_counts.append(materialized_df.count())
        return materialized_df

    monkeypatch.setattr(operator, "materialize", materialize_and_count)
    assert found(spark, rows, max_shard_bytes=20_000) == to_multiset(
        brute_force_repeats(rows, 200)
    )
    assert (
        len(excerpt_counts) > 1 and sum(excerpt_counts[1:]) < 2 * excerpt_counts[0]
    ), excerpt_counts


def test_handles_empty_input(spark):
    assert not found(spark, [])
