"""Near-duplicate detection using SuperMinHash, LSH banding, exact Jaccard verification and union-find.

Identical shingle sets are deduplicated first. Within each LSH bucket, every member is then compared with
a single pivot, which resolves a cluster of near-duplicates in linear time. Members that remain in different
components are compared pairwise, tile by tile, so no edge within a bucket is lost and bucket size is not
capped. Text is shuffled only for documents whose signatures nearly match.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.arrays import (
    byte_lengths,
    flatten_bytes,
    to_list_array,
    columns_to_numpy,
    sizes_to_offsets,
    slice_by_budget,
    to_struct_array,
)
from riskloom.llm.components import connected_components
from riskloom.llm.execution import (
    SLICE_BYTES,
    broadcast_if_small,
    map_groups,
    materialize,
    sliced_udf,
)
from riskloom.llm.sparse_join import join_sparse
from riskloom.llm.superminhash import shingle_sets, compute_signatures
from riskloom.llm.tiles import (
    TILE_KEYS,
    block_count,
    assign_block,
    replicate_to_tiles,
    iter_tile_blocks,
)

_CANDIDATE_SCHEMA = "bucket long, low int, high int, doc_id long, text_key long, cell long, slot long, partners array<long>"
_PAIRS_PER_BATCH = 1 << 13


@dataclass(frozen=True)
class MinHashSettings:
    """MinHash LSH parameters. The defaults miss fewer than 1 in 100,000 pairs exactly at the threshold."""

    shingle_words: int = 5
    min_similarity_percent: int = 80
    bands: int = 32
    band_slots: int = 5
    # A task holds two blocks of signatures, or two blocks of full texts, in memory at a time.
    block_rows: int = 2048
    block_shingles: int = 250_000

    @property
    def slots(self) -> int:
        return self.bands * self.band_slots

    @property
    def min_agreement(self) -> float:
        """Minimum number of matching slots: five standard deviations below the mean for a pair at the threshold."""
        similarity = self.min_similarity_percent / 100
        return self.slots * similarity - 5 * math.sqrt(
            self.slots * similarity * (1 - similarity)
        )


def group_near_duplicates(
    docs: DataFrame, settings: MinHashSettings = MinHashSettings()
) -> DataFrame:
    """Cluster near-duplicates, returning (doc_id, n_shingles, component_id, kept) for each (doc_id, text) row.

    Text is tokenized on ASCII whitespace with A-Z lowercased, and shingles are compared by 64-bit hash.
    `component_id` is the smallest doc_id in the connected component, and that document is the one kept.

    Null texts and texts without words match nothing. Long texts are never truncated. Rows that share a doc_id
    are treated as one document: each produces an output row and contributes its edges. A row with a null doc_id
    matches nothing, has no component and is kept. Other columns are ignored, and empty input gives empty output.
    """
    texts = docs.select(
        F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_key"), "text"
    )
    signature_udf = sliced_udf(
        docs.sparkSession,
        partial(_compute_signatures, settings),
        "n_shingles long, set_key binary, signature binary",
    )
    signatures = materialize(
        texts.withColumn("set", signature_udf("text")).select(
            "doc_id", "text_key", "set.*"
        )
    )

    valid_signatures = signatures.filter(
        (F.col("n_shingles") > 0) & F.col("doc_id").isNotNull()
    )
    representative = F.min(
        F.struct("doc_id", "text_key", "n_shingles", "signature")
    ).alias("first")
    distinct_sets = materialize(
        valid_signatures.groupBy("set_key")
        .agg(representative)
        .select("set_key", "first.*")
    )
    exact_duplicates = valid_signatures.join(
        distinct_sets.select("set_key", F.col("doc_id").alias("first")), "set_key"
    ).filter("doc_id != first")

    bucket_members = materialize(_find_shared_buckets(distinct_sets, settings))
    pivot_edges = _find_links(
        _build_pivot_tiles(bucket_members, settings), distinct_sets, texts, settings
    )
    components = connected_components(
        pivot_edges.union(exact_duplicates.select("doc_id", "first"))
    )
    remaining_edges = _find_links(
        _build_remaining_tiles(bucket_members, components, settings),
        distinct_sets,
        texts,
        settings,
    )
    if remaining_edges.count():
        components = connected_components(components.union(remaining_edges))

    return signatures.join(components.toDF("doc_id", "root"), "doc_id", "left").select(
        "doc_id",
        "n_shingles",
        F.coalesce("root", "doc_id").alias("component_id"),
        F.isnull("root").alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, settings: MinHashSettings = MinHashSettings()
) -> DataFrame:
    """Keep one row per `group_near_duplicates` component, preserving all columns.

    If several rows share the kept doc_id, the one whose text sorts first is retained.
    """
    duplicate_ids = materialize(
        group_near_duplicates(docs, settings)
        .groupBy("doc_id")
        .agg(F.bool_and("kept").alias("kept"), F.count("*").alias("rows"))
        .filter("doc_id is not null and (not kept or rows > 1)")
    )
    unique_docs = join_sparse(docs, duplicate_ids, ["doc_id"], "left_anti")
    repeated_ids = duplicate_ids.filter("kept").select("doc_id")
    if not repeated_ids.count():
        return unique_docs
    row_struct = F.struct(*(docs[position] for position in range(len(docs.columns))))
    repeated_rows = join_sparse(docs, repeated_ids, ["doc_id"], "left_semi").select(
        row_struct.alias("row")
    )
    first_row = F.min_by(
        "row", F.struct(F.isnull("row.text"), "row.text", F.to_json("row"))
    ).alias("row")
    return unique_docs.union(
        repeated_rows.groupBy("row.doc_id").agg(first_row).select("row.*")
    )


def _compute_signatures(settings: MinHashSettings, texts: pa.Array) -> pa.Array:
    shingles, offsets = shingle_sets(texts, settings.shingle_words)
    return to_struct_array(
        n_shingles=np.diff(offsets),
        set_key=pa.array(
            [
                xxhash.xxh3_128_digest(shingles[start:end])
                for start, end in pairwise(offsets.tolist())
            ]
        ),
        signature=pa.array(
            [
                row.tobytes()
                for row in compute_signatures(shingles, offsets, settings.slots)
            ]
        ),
    )


def _find_shared_buckets(
    distinct_sets: DataFrame, settings: MinHashSettings
) -> DataFrame:
    """Return the members of every LSH bucket with multiple documents, along with the bucket's size and pivot."""
    band_bytes = 2 * settings.band_slots
    banded = distinct_sets.select(
        "*", F.explode(F.sequence(F.lit(0), F.lit(settings.bands - 1))).alias("band")
    ).select(
        F.xxhash64(
            "band", F.substring("signature", F.col("band") * band_bytes + 1, band_bytes)
        ).alias("bucket"),
        "band",
        "doc_id",
    )
    shared_buckets = (
        banded.groupBy("bucket")
        .agg(F.min("doc_id").alias("pivot"), F.count("*").alias("size"))
        .filter("size > 1")
    )
    return banded.join(broadcast_if_small(materialize(shared_buckets)), "bucket")


def _build_pivot_tiles(
    bucket_members: DataFrame, settings: MinHashSettings
) -> DataFrame:
    """Build tiles that each pair a pivot with one block of the documents sharing a bucket with it."""
    pairs = (
        bucket_members.filter("doc_id != pivot")
        .groupBy("pivot", "doc_id")
        .agg(F.max("size").alias("size"))
    )
    pairs = pairs.withColumn(
        "high", assign_block("doc_id", block_count(F.col("size"), settings.block_rows))
    )
    sides = F.array(
        F.struct(F.col("pivot").alias("doc_id"), F.lit(-1).alias("block")),
        F.struct("doc_id", F.col("high").alias("block")),
    )
    tiles = pairs.select(
        F.col("pivot").alias("bucket"), "high", F.inline(sides)
    ).distinct()
    return tiles.withColumns(
        {"low": F.lit(-1), "band": F.lit(0), "group": F.col("doc_id")}
    )


def _build_remaining_tiles(
    bucket_members: DataFrame, components: DataFrame, settings: MinHashSettings
) -> DataFrame:
    """Build tiles for all pairs in a bucket, except pairs within its largest component or involving its pivot."""
    non_pivots = bucket_members.filter("size > 2 and doc_id != pivot").join(
        components.toDF("doc_id", "root"), "doc_id", "left"
    )
    non_pivots = materialize(
        non_pivots.select(
            "bucket", "band", "doc_id", F.coalesce("root", "doc_id").alias("group")
        )
    )
    unresolved_buckets = (
        non_pivots.groupBy("bucket", "group")
        .count()
        .groupBy("bucket")
        .agg(
            F.max(F.struct("count", "group"))["group"].alias("largest"),
            block_count(F.max("count"), settings.block_rows).alias("inner_blocks"),
            block_count(F.sum("count") - F.max("count"), settings.block_rows).alias(
                "outer_blocks"
            ),
        )
        .filter("outer_blocks > 0")
    )
    in_largest = F.col("group") == F.col("largest")
    inner_blocks = F.col("inner_blocks")
    outer_blocks = F.col("outer_blocks")
    return replicate_to_tiles(
        non_pivots.join(broadcast_if_small(materialize(unresolved_buckets)), "bucket"),
        block=F.when(
            in_largest, outer_blocks + assign_block("doc_id", inner_blocks)
        ).otherwise(assign_block("doc_id", outer_blocks)),
        opposite_blocks=F.when(in_largest, outer_blocks).otherwise(
            outer_blocks + inner_blocks
        ),
    )


def _find_links(
    tiles: DataFrame,
    distinct_sets: DataFrame,
    texts: DataFrame,
    settings: MinHashSettings,
) -> DataFrame:
    """Return enough verified edges to connect every similar pair in the tiles."""
    tile_signatures = tiles.select(*TILE_KEYS, "block", "band", "group", "doc_id").join(
        distinct_sets.drop("set_key"), "doc_id"
    )
    candidates = materialize(
        map_groups(
            tile_signatures,
            TILE_KEYS,
            partial(_filter_candidates, settings),
            _CANDIDATE_SCHEMA,
        )
    )
    join_keys = ["doc_id", "text_key"]
    candidate_texts = join_sparse(
        texts, candidates, join_keys, "left_semi"
    ).dropDuplicates(join_keys)
    cells = candidates.join(candidate_texts, join_keys)
    return materialize(
        map_groups(
            cells,
            [*TILE_KEYS, "cell"],
            partial(_verify_candidates, settings),
            "doc_id long, other long",
        )
    )


def _filter_candidates(
    settings: MinHashSettings, batch: pa.RecordBatch, offsets: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Yield documents that have a candidate match, partitioned into cells whose texts fit in memory."""
    signatures = (
        flatten_bytes(batch.column("signature"))[0].view("<u2").reshape(len(batch), -1)
    )
    bands, components, sizes = columns_to_numpy(batch, "band", "group", "n_shingles")

    def find_candidate_pairs(
        left: np.ndarray, right: np.ndarray, is_diagonal: bool
    ) -> np.ndarray:
        slot_matches = signatures[left, None] == signatures[right]
        left_idx, right_idx = np.nonzero(
            slot_matches.view(np.uint8).sum(axis=2, dtype=np.uint16)
            >= settings.min_agreement
        )
        a, b = left[left_idx], right[right_idx]
        band_matches = (
            slot_matches[left_idx, right_idx]
            .reshape(len(a), settings.bands, settings.band_slots)
            .all(axis=2)
        )
        # Emit each pair only in its first matching band to avoid duplicate comparisons.
        mask = (components[a] != components[b]) & ~band_matches[
            :, : bands[left[0]]
        ].any(axis=1)
        mask &= 100 * np.minimum(
            sizes[a], sizes[b]
        ) >= settings.min_similarity_percent * np.maximum(sizes[a], sizes[b])
        return np.stack([a, b])[:, mask & (a < b) if is_diagonal else mask]

    for left, right in iter_tile_blocks(batch, offsets):
        chunk_size, is_diagonal = max(1, _PAIRS_PER_BATCH // len(right)), left is right
        chunks = [
            (left[start : start + chunk_size], right[start:] if is_diagonal else right)
            for start in range(0, len(left), chunk_size)
        ]
        pairs = np.hstack(
            [find_candidate_pairs(*chunk, is_diagonal) for chunk in chunks]
        )
        if pairs.size:
            yield from _assign_pairs_to_cells(
                batch.select([*TILE_KEYS, "doc_id", "text_key"]),
                pairs,
                sizes,
                settings.block_shingles,
            )


def _assign_pairs_to_cells(
    members: pa.RecordBatch, pairs: np.ndarray, sizes: np.ndarray, shingle_budget: int
) -> Iterator[pa.RecordBatch]:
    """Partition a tile's pairs into cells, listing each member once per cell. `pairs` must be sorted by first member."""
    paired_rows, inverse_idx = np.unique(pairs, return_inverse=True)
    block_ids = sizes_to_offsets(sizes[paired_rows])[:-1] // shingle_budget
    cell_ids = (
        block_ids[inverse_idx[0]] * (block_ids[-1] + 1) + block_ids[inverse_idx[1]]
    )
    for cell_id in np.unique(cell_ids):
        left, right = pairs[:, cell_ids == cell_id]
        rows = np.union1d(left, right)
        partners = to_list_array(
            np.append(np.searchsorted(left, rows), len(left)),
            np.searchsorted(rows, right),
        )
        cell_columns = {
            "cell": np.full(len(rows), cell_id),
            "slot": np.arange(len(rows)),
            "partners": partners,
        }
        yield pa.record_batch(
            [*members.take(rows).columns, *cell_columns.values()],
            [*members.schema.names, *cell_columns],
        )


def _verify_candidates(
    settings: MinHashSettings, batch: pa.RecordBatch, offsets: np.ndarray
) -> Iterator[pa.RecordBatch]:
    doc_ids, slots = columns_to_numpy(batch, "doc_id", "slot")
    texts = batch.column("text")
    partners = batch.column("partners").to_numpy(zero_copy_only=False)
    edges = []
    for start_cell, end_cell in slice_by_budget(
        np.add.reduceat(byte_lengths(texts), offsets[:-1]), SLICE_BYTES
    ):
        shingles, set_offsets = shingle_sets(
            texts[offsets[start_cell] : offsets[end_cell]], settings.shingle_words
        )
        shingles_by_row = dict(
            enumerate(np.split(shingles, set_offsets[1:-1]), offsets[start_cell])
        )
        for start, end in pairwise(offsets[start_cell : end_cell + 1]):
            rows = start + np.argsort(slots[start:end])
            cell_edges = _find_spanning_links(
                [shingles_by_row[row] for row in rows],
                partners[rows],
                settings.min_similarity_percent,
            )
            edges += [(rows[a], rows[b]) for a, b in cell_edges]
    a, b = np.array(edges, np.int64).reshape(-1, 2).T
    yield pa.record_batch({"doc_id": doc_ids[a], "other": doc_ids[b]})


def _find_spanning_links(
    doc_shingles: list[np.ndarray], partners: np.ndarray, min_similarity_percent: int
) -> Iterator[tuple[int, int]]:
    """Yield candidate pairs that meet the exact Jaccard threshold, skipping pairs that are already connected."""
    components = np.arange(len(doc_shingles))
    for doc_idx, (shingles, candidates) in enumerate(zip(doc_shingles, partners)):
        candidates = candidates[components[candidates] != components[doc_idx]]
        if not len(candidates):
            continue
        sizes = np.array([len(doc_shingles[other_idx]) for other_idx in candidates])
        candidate_shingles = np.concatenate(
            [doc_shingles[other_idx] for other_idx in candidates]
        )
        is_shared = (
            shingles.take(np.searchsorted(shingles, candidate_shingles), mode="clip")
            == candidate_shingles
        )
        intersection_sizes = np.add.reduceat(
            is_shared, sizes_to_offsets(sizes)[:-1], dtype=np.int64
        )
        matches = candidates[
            100 * intersection_sizes
            >= min_similarity_percent * (len(shingles) + sizes - intersection_sizes)
        ]
        matched_components, first_match_idx = np.unique(
            components[matches], return_index=True
        )
        components[np.isin(components, matched_components)] = components[doc_idx]
        yield from ((doc_idx, other_idx) for other_idx in matches[first_match_idx])
