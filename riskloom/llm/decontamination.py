"""Detect benchmark contamination in a corpus by winnowing (Schleimer, Wilkerson and Aiken, 2003).

The minimum of every w consecutive k-gram hashes is selected as a fingerprint, so two texts that share
w + k - 1 consecutive words share a fingerprint. Documents and benchmark items are joined on fingerprint, and
each match is extended word by word in both directions. Fingerprints are stored with their context words, so
the corpus is read once and never shuffled, and matches are verified against the actual words.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.llm.arrays import (
    run_start_mask,
    to_list_array,
    find_segment_indices,
    concat_ranges,
    sliding_argmin,
    to_struct_array,
)
from riskloom.llm.execution import (
    ROW_KEY,
    broadcast_if_small,
    materialize,
    row_key,
    sliced_udf,
)
from riskloom.llm.spans import merge_overlaps, total_length
from riskloom.llm.sparse_join import join_sparse
from riskloom.llm.words import SPLIT_ON_PUNCTUATION, TokenizedTexts

# Maximum number of 64-bit cells in the Bloom filter that prunes non-matching fingerprints before the join.
# A larger benchmark raises the false positive rate but does not change the result.
MAX_FILTER_CELLS = 1 << 22

_WINNOWED = (
    "n_words long, seeds array<struct<fingerprint: long, bits: long, position: long,"
    " before: array<binary>, onward: array<binary>>>"
)


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window_words: int = 10
) -> DataFrame:
    """Return (doc_id, n_words, hit_spans, n_hit, item_ids) for each (doc_id, text) row.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased. A window is
    `window_words` consecutive words of a benchmark item (item_id, text), or all words of a shorter item.
    `hit_spans` are the word ranges covered by any matching window, `n_hit` is their total length,
    and `item_ids` are the distinct matching items.

    Null and empty texts have no words, and long texts are not truncated. Each document row is evaluated
    independently, even if its doc_id is null or duplicated. An item with a null id contributes to `hit_spans`
    but is omitted from `item_ids`. Other columns are ignored. An empty benchmark produces no matches, and an
    empty corpus produces empty output.
    """
    winnowed, hits = _match_benchmark(docs, benchmark, window_words)
    is_candidate = F.size("seeds.position") > 0
    candidates = winnowed.filter(is_candidate).drop("seeds").join(hits, ROW_KEY, "left")
    spans = F.coalesce("hit_spans", F.array())
    return candidates.unionByName(
        winnowed.filter(~is_candidate).drop("seeds"), allowMissingColumns=True
    ).select(
        "doc_id",
        "n_words",
        spans.alias("hit_spans"),
        total_length(spans).alias("n_hit"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window_words: int = 10
) -> DataFrame:
    """Return the rows for which `find_contamination` finds no match, preserving all columns."""
    _, hits = _match_benchmark(docs, benchmark, window_words)
    return join_sparse(
        docs,
        hits,
        dict(zip(ROW_KEY, row_key(docs["doc_id"], docs["text"]))),
        "left_anti",
    )


def _match_benchmark(
    docs: DataFrame, benchmark: DataFrame, window_words: int
) -> tuple[DataFrame, DataFrame]:
    """Return all documents with their Bloom-filtered fingerprints, and the spans and item ids of matching documents."""
    spark = docs.sparkSession
    winnow_items = sliced_udf(spark, partial(_winnow_items, window_words), _WINNOWED)
    items = materialize(
        benchmark.select("item_id", winnow_items("text").alias("item")).select(
            "item_id", "item.*"
        )
    )
    min_match_words = F.least("n_words", F.lit(window_words)).alias("needed")
    item_seeds = items.select("item_id", min_match_words, F.inline("seeds"))

    seed_counts_by_length = dict(item_seeds.groupBy("needed").count().collect())
    guarantees = sorted(
        set(
            _guarantee_threshold(
                np.array(list(seed_counts_by_length), np.int64), window_words
            ).tolist()
        )
    )
    bloom = spark.sparkContext.broadcast(
        _build_bloom_filter(item_seeds, sum(seed_counts_by_length.values()))
    )
    winnow_docs = sliced_udf(
        spark, partial(_winnow_documents, window_words, guarantees, bloom), _WINNOWED
    )
    winnowed = docs.select(
        "doc_id",
        *row_key(F.col("doc_id"), F.col("text")),
        winnow_docs("text").alias("document"),
    )
    winnowed = materialize(winnowed.select("doc_id", *ROW_KEY, "document.*"))

    contexts = item_seeds.select(
        "fingerprint", "item_id", "needed", F.struct("before", "onward").alias("item")
    )
    context_words = F.concat("item.before", "item.onward")
    context_bytes = F.aggregate(
        context_words, F.lit(96), lambda acc, word: acc + F.length(word) + 16
    )
    matches = (
        winnowed.select(*ROW_KEY, F.inline("seeds"))
        .join(broadcast_if_small(contexts, context_bytes), "fingerprint")
        .withColumn(
            "start", F.col("position") - _common_prefix_length("before", "item.before")
        )
        .withColumn(
            "end", F.col("position") + _common_prefix_length("onward", "item.onward")
        )
        .filter(F.col("end") - F.col("start") >= F.col("needed"))
    )
    hits = matches.groupBy(ROW_KEY).agg(
        merge_overlaps(F.sort_array(F.collect_set(F.struct("start", "end")))).alias(
            "hit_spans"
        ),
        F.sort_array(F.collect_set("item_id")).alias("item_ids"),
    )
    return winnowed, materialize(hits)


def _common_prefix_length(left: str, right: str) -> Column:
    is_equal = F.zip_with(left, right, lambda a, b: a.eqNullSafe(b))
    return F.array_position(F.array_append(is_equal, False), False) - 1


def _build_bloom_filter(item_seeds: DataFrame, count: int) -> np.ndarray:
    cells = np.zeros(min(MAX_FILTER_CELLS, 4 << count.bit_length()), np.int64)
    cell_index = F.col("fingerprint").bitwiseAND(len(cells) - 1).alias("cell")
    populated_cells = (
        item_seeds.groupBy(cell_index).agg(F.bit_or("bits").alias("bits")).toArrow()
    )
    cells[populated_cells["cell"].to_numpy()] = populated_cells["bits"].to_numpy()
    return cells


def _bloom_bit_masks(fingerprints: np.ndarray) -> np.ndarray:
    """Return a mask of the (up to) four bits that each fingerprint sets in its Bloom filter cell."""
    return np.bitwise_or.reduce(
        [1 << (fingerprints >> shift & 63) for shift in (24, 30, 36, 42)]
    )


def _guarantee_threshold(item_word_counts: np.ndarray, window_words: int) -> np.ndarray:
    """Return the match length that must be detected, rounded down to a power of two so short items share passes."""
    power_of_two = 1 << np.log2(np.maximum(item_word_counts, 1)).astype(np.int64)
    return np.where(item_word_counts >= window_words, window_words, power_of_two)


def _winnow(
    words: TokenizedTexts, threshold: int, text_mask: np.ndarray | bool = True
) -> np.ndarray:
    """Return a two-row array of positions and fingerprints for the texts selected by `text_mask`."""
    ngram_size = threshold // 2 + 1
    ngram_hashes = words.grams(ngram_size)
    window_starts = concat_ranges(
        words.offsets[:-1], np.maximum(words.counts - threshold + 1, 0) * text_mask
    )
    positions = sliding_argmin(ngram_hashes, threshold - ngram_size + 1)[window_starts]
    positions = positions[run_start_mask(positions)]
    return np.stack([positions, ngram_hashes[positions].view(np.int64)])


def _winnow_items(window_words: int, texts: pa.Array) -> pa.Array:
    words = TokenizedTexts.split(texts, SPLIT_ON_PUNCTUATION)
    thresholds = _guarantee_threshold(words.counts, window_words)
    return _attach_context(
        words,
        [_winnow(words, t, thresholds == t) for t in set(thresholds.tolist())],
        window_words,
    )


def _winnow_documents(
    window_words: int, guarantees: Sequence[int], bloom: Broadcast, texts: pa.Array
) -> pa.Array:
    words = TokenizedTexts.split(texts, SPLIT_ON_PUNCTUATION)
    cells = bloom.value
    candidate_seeds = []
    for threshold in guarantees:
        seeds = _winnow(words, threshold)
        bit_masks = _bloom_bit_masks(seeds[1])
        candidate_seeds.append(
            seeds[:, cells[seeds[1] & len(cells) - 1] & bit_masks == bit_masks]
        )
    return _attach_context(words, candidate_seeds, window_words)


def _attach_context(
    words: TokenizedTexts, seed_arrays: list[np.ndarray], window_words: int
) -> pa.Array:
    """Attach to each fingerprint the context words of every window that could contain it, ordered nearest first."""
    seeds = np.hstack([np.empty((2, 0), np.int64), *seed_arrays])
    positions, fingerprints = seeds[:, np.argsort(seeds[0])]
    text_indices = find_segment_indices(words.offsets, positions)
    starts = np.maximum(positions - window_words + 1, words.offsets[text_indices])
    ends = np.minimum(positions + window_words, words.offsets[text_indices + 1])
    seeds = to_struct_array(
        fingerprint=fingerprints,
        bits=_bloom_bit_masks(fingerprints),
        position=positions - words.offsets[text_indices],
        before=pa.array(
            [words.between(*span)[::-1] for span in zip(starts, positions)],
            pa.list_(pa.binary()),
        ),
        onward=pa.array(
            [words.between(*span) for span in zip(positions, ends)],
            pa.list_(pa.binary()),
        ),
    )
    return to_struct_array(
        n_words=words.counts,
        seeds=to_list_array(np.searchsorted(positions, words.offsets), seeds),
    )
