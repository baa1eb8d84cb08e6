from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

import pytest

from riskloom.llm import decontamination, execution
from riskloom.llm.decontamination import drop_contaminated, find_contamination
from riskloom.llm.queries import benchmark_contamination
from riskloom.llm.tables import read_table
from tests.llm.samples import (
    to_multiset,
    create_test_df,
    make_edge_case_documents,
    generate_text,
)

ITEMS_SCHEMA = "item_id long, text string"


def tokenize(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def brute_force_contamination(docs, items):
    ngram_index = defaultdict(set)
    for item_id, text in items:
        words = tokenize(text)
        for start in range(max(len(words) - 9, bool(words))):
            ngram_index[tuple(words[start : start + 10])].add(item_id)
    for doc_id, text in docs:
        words = tokenize(text)
        matched_positions = set()
        matched_ids = set()
        for size in set(map(len, ngram_index)):
            for start in range(len(words) - size + 1):
                if item_ids := ngram_index.get(tuple(words[start : start + size])):
                    matched_positions.update(range(start, start + size))
                    matched_ids |= item_ids - {None}
        yield doc_id, len(words), len(matched_positions), tuple(sorted(matched_ids))


def test_query_matches_brute_force(spark, medium_dir):
    docs = read_table(spark, medium_dir, "documents").select("doc_id", "text").collect()
    expected = [
        (
            doc_id,
            n_words,
            n_hit,
            len(item_ids),
            hashlib.sha256(",".join(sorted(map(str, item_ids))).encode()).hexdigest(),
            n_hit > 0,
        )
        for doc_id, n_words, n_hit, item_ids in brute_force_contamination(
            docs, read_table(spark, medium_dir, "benchmark").collect()
        )
    ]
    assert any(row[-1] for row in expected)
    assert to_multiset(benchmark_contamination(spark, medium_dir)) == to_multiset(
        expected
    )


@pytest.mark.parametrize("is_benchmark_large", [False, True])
def test_finds_all_ngram_matches_with_ties_and_short_items(
    spark, monkeypatch, is_benchmark_large
):
    if is_benchmark_large:
        monkeypatch.setattr(execution, "MAX_BROADCAST_BYTES", 0)
        monkeypatch.setattr(decontamination, "MAX_FILTER_CELLS", 16)
    rng = random.Random(0)

    def generate_repetitive_text(num_words):
        return " ".join(rng.choices(["a", "B,"], k=num_words))

    items = [
        (item_id, generate_repetitive_text(num_words))
        for item_id, num_words in enumerate([7, 8, 9, 9, 10, 11, 14, 25])
    ]
    items += [
        (20, "ONE"),
        (21, None),
        (22, "?!"),
        (None, generate_text(9009, 12)),
        (23, generate_text(9108, 3)),
        (23, "z " * 30),
    ]
    items += [
        (24, generate_text(9007, 20)),
        (24, generate_text(9007, 20)),
        (25, " ".join(generate_text(9010, 120_000).split()[-10:])),
    ]
    docs = [(n, generate_repetitive_text(n)) for n in range(120)]
    docs += [(200, "z " * 9), (201, "Z-" * 10), *make_edge_case_documents()]
    actual = find_contamination(
        create_test_df(spark, docs), create_test_df(spark, items, ITEMS_SCHEMA)
    ).collect()
    assert to_multiset(
        (r.doc_id, r.n_words, r.n_hit, tuple(r.item_ids)) for r in actual
    ) == to_multiset(brute_force_contamination(docs, items))


def test_drop_contaminated_filters_rows_with_same_id_independently(spark):
    contaminated_text = f"{generate_text(1, 30)} {generate_text(2, 10)}"
    clean_text = f"{generate_text(1, 30)} {generate_text(2, 9)}"
    docs_df = create_test_df(
        spark,
        [
            (1, contaminated_text),
            (1, clean_text),
            (None, contaminated_text),
            (None, clean_text),
            (2, None),
        ],
    )
    clean_df = drop_contaminated(
        docs_df, create_test_df(spark, [(0, generate_text(2, 40))], ITEMS_SCHEMA)
    )
    assert clean_df.columns == docs_df.columns
    assert to_multiset(clean_df.select("doc_id", "text")) == to_multiset(
        [(1, clean_text), (None, clean_text), (2, None)]
    )


def test_empty_tables(spark):
    assert (
        find_contamination(
            create_test_df(spark, []), create_test_df(spark, [(1, "a b")], ITEMS_SCHEMA)
        ).count()
        == 0
    )
    [row] = find_contamination(
        create_test_df(spark, [(1, "a b")]), create_test_df(spark, [], ITEMS_SCHEMA)
    ).collect()
    assert tuple(row) == (1, 2, [], 0, [])
