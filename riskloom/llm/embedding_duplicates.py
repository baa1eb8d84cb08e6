"""Group near-duplicate embeddings using spherical-cap filters, a join on filter buckets, and exact verification.

Identical vectors are deduplicated first. The join carries only a compact SimHash sketch of each vector, and full
vectors are fetched only for bucket members that have a candidate match in that bucket. Large buckets are split into
tiles. Each tile returns edge counts and a spanning forest, so the pairs of a dense cluster are never emitted as rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.arrays import (
    flatten_bytes,
    to_list_array,
    columns_to_numpy,
    sizes_to_offsets,
    concat_ranges,
)
from riskloom.llm.cap_filters import CapFilters
from riskloom.llm.components import connected_components, union_find
from riskloom.llm.execution import (
    broadcast_if_small,
    map_batches,
    map_groups,
    materialize,
)
from riskloom.llm.tiles import (
    TILE_KEYS,
    block_count,
    assign_block,
    replicate_to_tiles,
    iter_tile_blocks,
)

_CONTENT_HASH_COLUMNS = ["content_low", "content_high"]
_SKETCH_BITS = 256
_VECTORS_PER_BATCH = 2048
_DECODED_SCHEMA = "node long, sketch binary, filters array<long>"
_CANDIDATE_SCHEMA = "bucket long, low int, high int, block int, node long"
_LINK_SCHEMA = "node long, n_links long, first long, root long"


@dataclass(frozen=True)
class CosineSettings:
    min_cosine: float = 0.9
    # False negative rate for pairs exactly at `min_cosine`; it drops sharply for more similar pairs.
    miss_rate: float = 1e-4
    bucket_rows: int = 64
    # Each task holds two blocks of a bucket in memory at a time.
    block_rows: int = 1024
    seed: int = 0

    @property
    def max_sketch_distance(self) -> float:
        """Hamming distance cutoff, five standard deviations above the mean for a pair at `min_cosine`."""
        mismatch_prob = math.acos(self.min_cosine) / math.pi
        return (
            _SKETCH_BITS * mismatch_prob
            + 5 * math.sqrt(_SKETCH_BITS * mismatch_prob * (1 - mismatch_prob))
            + 1
        )


def group_similar_vectors(
    vectors: DataFrame, settings: CosineSettings = CosineSettings()
) -> DataFrame:
    """Return (vec_id, n_links, component_id, kept) for each (vec_id, embedding) row.

    Two rows are linked if their cosine similarity, in double precision, is at least `min_cosine`. `component_id` is
    the smallest vec_id in the connected component, and `kept` is true for that vector.

    Vectors that are null, empty or zero, or contain a null or non-finite value, are never linked, nor are pairs with
    different dimensions. Rows that share a vec_id have separate link counts but belong to the same component. A row
    with a null vec_id has no links or component and is kept. Other columns are ignored, and empty input produces
    empty output.
    """
    embedding = F.col("embedding")
    is_finite = F.forall(
        embedding, lambda value: F.coalesce(F.abs(value) < math.inf, F.lit(False))
    )
    is_valid = (
        F.isnotnull("vec_id")
        & is_finite
        & F.exists(embedding, lambda value: value != 0)
    )
    hashed = vectors.select(
        F.col("vec_id").cast("long"),
        embedding,
        *(
            F.xxhash64(F.lit(name), embedding).alias(name)
            for name in _CONTENT_HASH_COLUMNS
        ),
        is_valid.eqNullSafe(True).alias("usable"),
    )
    unique_vectors = materialize(
        hashed.filter("usable")
        .groupBy(_CONTENT_HASH_COLUMNS)
        .agg(
            F.min("vec_id").alias("first"),
            F.count("*").alias("copies"),
            F.any_value(embedding).alias("embedding"),
        )
        .withColumn("node", F.monotonically_increasing_id())
    )
    links = materialize(
        _find_links(unique_vectors.drop(*_CONTENT_HASH_COLUMNS), settings)
    )
    link_counts = unique_vectors.join(
        links.groupBy("node").agg(F.sum("n_links").alias("others")), "node", "left"
    ).select(
        *_CONTENT_HASH_COLUMNS,
        "first",
        (F.col("copies") - 1 + F.zeroifnull("others")).alias("n_links"),
    )
    valid_rows = materialize(
        hashed.filter("usable")
        .join(link_counts, _CONTENT_HASH_COLUMNS)
        .select("vec_id", "first", "n_links")
    )
    exact_duplicates = valid_rows.filter("vec_id != first").select("vec_id", "first")
    components = connected_components(
        links.select("first", "root").union(exact_duplicates)
    ).toDF("vec_id", "root")
    invalid_rows = hashed.filter("not usable").select(
        "vec_id", F.lit(0).alias("n_links")
    )
    return (
        valid_rows.drop("first")
        .union(invalid_rows)
        .join(components, "vec_id", "left")
        .select(
            "vec_id",
            "n_links",
            F.coalesce("root", "vec_id").alias("component_id"),
            F.isnull("root").alias("kept"),
        )
    )


def _find_links(unique_vectors: DataFrame, settings: CosineSettings) -> DataFrame:
    """Return one row per tile and linked vector, with the vector's link count and component root within that tile."""
    filter_params = settings.bucket_rows, settings.min_cosine, settings.miss_rate
    decode = partial(
        _decode,
        CapFilters.design(unique_vectors.count(), *filter_params, settings.seed),
    )
    decoded = materialize(
        map_batches(unique_vectors.select("node", "embedding"), decode, _DECODED_SCHEMA)
    )

    members = decoded.select("node", "sketch", F.explode("filters").alias("bucket"))
    block_counts = members.groupBy("bucket").agg(
        block_count(F.count("*"), settings.block_rows).alias("blocks")
    )
    members = members.join(
        broadcast_if_small(materialize(block_counts.filter("blocks > 1"))),
        "bucket",
        "left",
    )
    n_blocks = F.coalesce("blocks", F.lit(1))
    tiles = replicate_to_tiles(members, assign_block("node", n_blocks), n_blocks).drop(
        "blocks"
    )

    candidates = map_groups(
        tiles,
        TILE_KEYS,
        partial(_filter_candidates, settings.max_sketch_distance),
        _CANDIDATE_SCHEMA,
    )
    candidate_vectors = candidates.join(
        unique_vectors.join(decoded.drop("sketch"), "node"), "node"
    )
    return map_groups(
        candidate_vectors,
        TILE_KEYS,
        partial(_verify_candidates, settings.min_cosine),
        _LINK_SCHEMA,
    )


def _to_scaled_matrix(embeddings: pa.ListArray) -> np.ndarray:
    """Stack equal-length vectors into a matrix, scaling each row by a power of two to avoid overflow when squaring."""
    matrix = (
        embeddings.flatten().to_numpy().astype(np.float64).reshape(len(embeddings), -1)
    )
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _decode(
    filters: CapFilters, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        dimensions = batch.column("embedding").value_lengths().to_numpy()
        for dimension in np.unique(dimensions).tolist():
            same_dim_batch = batch.filter(dimensions == dimension)
            rng = np.random.default_rng([filters.seed, dimension, filters.codes])
            hyperplanes = rng.standard_normal((dimension, _SKETCH_BITS))
            for start in range(0, len(same_dim_batch), _VECTORS_PER_BATCH):
                chunk = same_dim_batch.slice(start, _VECTORS_PER_BATCH)
                matrix = _to_scaled_matrix(chunk.column("embedding"))
                filter_ids, offsets = filters.passed_by(
                    matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
                )
                sketches = pa.array(
                    map(bytes, np.packbits(matrix @ hyperplanes > 0, axis=1))
                )
                yield pa.record_batch(
                    {
                        "node": chunk["node"],
                        "sketch": sketches,
                        "filters": to_list_array(offsets, filter_ids),
                    }
                )


def _filter_candidates(
    max_distance: float, batch: pa.RecordBatch, offsets: np.ndarray
) -> Iterator[pa.RecordBatch]:
    lanes = (
        flatten_bytes(batch.column("sketch"))[0]
        .view(np.uint64)
        .reshape(len(batch), -1)
        .T.copy()
    )
    is_candidate = np.zeros(len(batch), bool)
    for left, right in iter_tile_blocks(batch, offsets):
        hamming_distances = np.zeros((len(left), len(right)), np.uint16)
        for lane in lanes:
            hamming_distances += np.bitwise_count(lane[left, None] ^ lane[right])
        is_candidate_pair = (hamming_distances <= int(max_distance)) & (
            left[:, None] != right
        )
        is_candidate[left] = is_candidate_pair.any(axis=1)
        is_candidate[right] = is_candidate_pair.any(axis=0)
    yield batch.select([*TILE_KEYS, "block", "node"]).filter(is_candidate)


def _verify_candidates(
    min_cosine: float, batch: pa.RecordBatch, offsets: np.ndarray
) -> Iterator[pa.RecordBatch]:
    bucket, node, min_vec_ids, copy_counts = columns_to_numpy(
        batch, "bucket", "node", "first", "copies"
    )
    filters = batch["filters"].flatten().to_numpy()
    filter_counts = batch["filters"].value_lengths().to_numpy()
    filter_offsets = sizes_to_offsets(filter_counts)

    def shares_earlier_bucket(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Flag pairs that share a lower-numbered bucket, so each pair is counted only in its first shared bucket."""
        rows = left if left is right else np.concatenate([left, right])
        filter_ids = filters[concat_ranges(filter_offsets[rows], filter_counts[rows])]
        is_earlier = filter_ids < bucket[left[0]]
        _, col_indices, member_counts = np.unique(
            filter_ids[is_earlier], return_inverse=True, return_counts=True
        )
        if member_counts.max(initial=0) == len(rows):
            return np.ones((len(left), len(right)), bool)
        row_indices = np.repeat(np.arange(len(rows)), filter_counts[rows])[is_earlier]
        is_shared = member_counts[col_indices] > 1
        incidence = np.zeros((len(rows), (member_counts > 1).sum()), np.float32)
        incidence[
            row_indices[is_shared],
            (np.cumsum(member_counts > 1) - 1)[col_indices[is_shared]],
        ] = 1
        return incidence[: len(left)] @ incidence[-len(right) :].T > 0

    n_links = np.zeros(len(batch), np.int64)
    root = np.arange(len(batch))
    for left, right in iter_tile_blocks(batch, offsets):
        should_compare = ~shares_earlier_bucket(left, right) & (left[:, None] != right)
        if not should_compare.any():
            continue
        a, b = (
            _to_scaled_matrix(batch.column("embedding").take(side))
            for side in (left, right)
        )
        cosines = (
            a @ b.T / np.outer(np.linalg.norm(a, axis=1), np.linalg.norm(b, axis=1))
        )
        is_link = (cosines >= min_cosine) & should_compare
        n_links[left], n_links[right] = (
            is_link @ copy_counts[right],
            copy_counts[left] @ is_link,
        )
        left_indices, right_indices = np.nonzero(is_link)
        start = min(left[0], right[0])
        end = max(left[-1], right[-1]) + 1
        root[start:end] = start + union_find(
            end - start, left[left_indices] - start, right[right_indices] - start
        )
    yield pa.record_batch(
        {
            "node": node,
            "n_links": n_links,
            "first": min_vec_ids,
            "root": min_vec_ids[root],
        }
    ).filter(n_links > 0)
