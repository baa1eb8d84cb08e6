"""Exact substring deduplication: remove every long byte string that occurs more than once in a corpus.

A suffix array over a large corpus does not fit on one machine, so the index is sharded to co-locate identical
windows. Each window has an anchor (a minimizer: its substring with the smallest hash), and identical windows
share an anchor. A window whose anchor is unique cannot repeat and is not indexed. The rest are shuffled as text
excerpts to their anchor's shard, where a Burrows-Wheeler index identifies the duplicates.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.arrays import (
    GOLDEN_RATIO_64,
    byte_lengths,
    run_start_mask,
    sliding_uint64,
    flatten_bytes,
    mix64,
    columns_to_numpy,
    sizes_to_offsets,
    find_segment_indices,
    concat_ranges,
    run_offsets,
    slice_by_budget,
    sliding_argmin,
)
from riskloom.llm.burrows_wheeler import count_occurrences
from riskloom.llm.execution import (
    ROW_KEY,
    SLICE_BYTES,
    broadcast_if_small,
    map_batches,
    map_groups,
    materialize,
    row_key,
)
from riskloom.llm.spans import slice_by_span, gaps, merge_overlaps
from riskloom.llm.sparse_join import join_sparse

MAX_SHARD_BYTES = 3 << 19
# Anchors up to this frequency are sharded by one of their locations, so neighbouring anchors of a duplicated
# passage share a shard and its windows are shuffled as one excerpt. More frequent anchors each get their own shard.
_RARE_ANCHOR = 16
_PLACE_BYTES = 1 << 14
_MAX_RUN_WINDOWS = 256
_WINDOWS_AT_ONCE = 1 << 15
_INDEX_BYTES = 1 << 18

_RUNS = "row_id long, row_hash long, anchor long, first long, stop long, recurs boolean"
_EXCERPTS = (
    "owner_id long, owner_hash long, offset long, row_id long, row_hash long, shard long, size long, copies long,"
    " content binary"
)
_SPANS = "row_id long, row_hash long, start long, end long"


def remove_repeats(
    docs: DataFrame, min_bytes: int = 200, max_shard_bytes: int = MAX_SHARD_BYTES
) -> DataFrame:
    """Remove repeated substrings from rows of (doc_id, text), returning doc_id, n_bytes, removed and kept.

    Any substring of `min_bytes` UTF-8 bytes that also starts at another position, in the same or another document,
    is removed everywhere it occurs. `removed` lists the maximal removed spans as (start, end). `kept` holds the
    remaining bytes as binary, since a span may end inside a multi-byte character.

    Null text is treated as empty, and long texts are not truncated. Every row counts as an occurrence, even if its
    doc_id is null or duplicated, so duplicate rows count as repeats of each other. Other columns are ignored, and
    empty input produces empty output.
    """
    if min_bytes < 8:
        raise ValueError("min_bytes must be at least 8.")
    content = F.coalesce("text", F.lit("")).cast("binary").alias("content")
    texts = docs.select("doc_id", *row_key(F.col("doc_id"), F.col("text")), content)
    anchor_sizes = [max(8, round(fraction * min_bytes)) for fraction in (0.32, 0.92, 1)]
    weighted_texts = texts.drop("doc_id").withColumn("copies", F.lit(1))
    spans = _find_repeated_spans(
        weighted_texts, min_bytes, anchor_sizes, max_shard_bytes
    )
    removals = materialize(_merge_spans_per_text(spans))

    removed = F.coalesce("removed", F.array())
    size = F.length("content").cast("long")
    kept_segments = F.transform(
        gaps(removed, size),
        lambda gap: slice_by_span(F.col("content"), gap).cast("string"),
    )
    return join_sparse(
        texts, removals, ROW_KEY, "left", 48 + 32 * F.size("removed")
    ).select(
        "doc_id",
        size.alias("n_bytes"),
        removed.alias("removed"),
        F.array_join(kept_segments, "").cast("binary").alias("kept"),
    )


def _find_repeated_spans(
    texts: DataFrame, window: int, anchor_sizes: Sequence[int], max_shard_bytes: int
) -> DataFrame:
    """Find the byte ranges covered by repeated windows, counting each text `copies` times.

    Identical excerpts are indexed once, weighted by their count. A shard that is still oversized, for example due
    to a very common line, is searched in parts and then resharded by longer anchors. The final anchor is the
    entire window.
    """
    runs = materialize(
        map_batches(texts, partial(_find_anchor_runs, window, anchor_sizes[0]), _RUNS)
    )
    location = F.shiftleft("row_hash", 20) + F.floor(F.col("first") / _PLACE_BYTES)
    shard_key = F.when(F.col("count") <= _RARE_ANCHOR, F.col("place")).otherwise(
        F.col("anchor")
    )
    anchor_shards = (
        runs.groupBy("anchor")
        .agg(
            F.count("*").alias("count"),
            F.bool_or("recurs").alias("recurs"),
            F.min(location).alias("place"),
        )
        .filter("count > 1 or recurs")
        .select("anchor", shard_key.alias("shard"))
    )
    sorted_runs = F.sort_array(F.collect_set(F.struct("first", "stop", "shard"))).alias(
        "runs"
    )
    candidate_runs = materialize(
        runs.join(broadcast_if_small(materialize(anchor_shards)), "anchor")
        .groupBy(ROW_KEY)
        .agg(sorted_runs)
    )
    candidate_texts = join_sparse(texts, candidate_runs, ROW_KEY, "left_semi").join(
        candidate_runs, ROW_KEY
    )
    excerpts = materialize(
        map_batches(candidate_texts, partial(_extract_excerpts, window), _EXCERPTS)
    )

    aggregations = F.sum("copies").alias("copies"), F.any_value("content").alias(
        "content"
    )
    distinct_excerpts = materialize(
        excerpts.groupBy(*ROW_KEY, "shard", "size").agg(*aggregations)
    )
    shard_sizes = distinct_excerpts.groupBy("shard").agg(F.sum("size").alias("total"))
    oversized_shards = materialize(shard_sizes.filter(F.col("total") > max_shard_bytes))
    search = partial(
        map_groups,
        keys=["shard"],
        function=partial(_search_shards, window),
        schema=_SPANS,
    )
    if len(anchor_sizes) > 1 and oversized_shards.count():
        oversized_shards = broadcast_if_small(oversized_shards)
        resharded_spans = _find_spans_in_oversized_shards(
            distinct_excerpts.join(oversized_shards, "shard"),
            window,
            anchor_sizes[1:],
            max_shard_bytes,
        )
        spans = search(
            distinct_excerpts.join(oversized_shards, "shard", "left_anti")
        ).union(resharded_spans)
    else:
        spans = search(distinct_excerpts)
    return _map_spans_to_source_texts(excerpts, spans)


def _find_spans_in_oversized_shards(
    excerpts: DataFrame, window: int, anchor_sizes: Sequence[int], max_shard_bytes: int
) -> DataFrame:
    """Find repeated spans in excerpts whose shard size (`total` bytes) is too large for a single index.

    Shard skew comes from similar excerpts, so most windows already repeat within any one part of the shard.
    Only one occurrence of each window per part is resharded by longer anchors to find repeats across parts.
    """
    partitioned = excerpts.withColumn(
        "part", F.pmod("row_hash", F.ceil(F.col("total") / max_shard_bytes))
    )
    deduplicate = partial(_deduplicate_within_parts, window)
    part_spans = materialize(
        map_groups(
            partitioned, ["shard", "part"], deduplicate, f"{_SPANS}, content binary"
        )
    )
    first_occurrences = (
        part_spans.filter("content is not null")
        .selectExpr(
            "row_id as owner_id",
            "row_hash as owner_hash",
            "start as offset",
            "content",
            "1 as copies",
        )
        .selectExpr("*", "owner_id as row_id", "owner_hash ^ offset as row_hash")
    )
    cross_part_spans = _find_repeated_spans(
        first_occurrences.select(*ROW_KEY, "content", "copies"),
        window,
        anchor_sizes,
        max_shard_bytes,
    )
    return (
        part_spans.filter("content is null")
        .drop("content")
        .union(_map_spans_to_source_texts(first_occurrences, cross_part_spans))
    )


def _map_spans_to_source_texts(excerpts: DataFrame, spans: DataFrame) -> DataFrame:
    """Convert excerpt-relative spans to spans in the source texts."""
    # Longer anchors yield many overlapping spans per excerpt. Merge them before the join fans them out to every copy.
    excerpt_spans = excerpts.join(_merge_spans_per_text(spans), ROW_KEY).select(
        "owner_id", "owner_hash", "offset", F.inline("removed")
    )
    return excerpt_spans.selectExpr(
        "owner_id as row_id",
        "owner_hash as row_hash",
        "offset + start as start",
        "offset + end as end",
    )


def _merge_spans_per_text(spans: DataFrame) -> DataFrame:
    """Return one row per text with its spans in `removed`, merging overlapping or adjacent spans."""
    merged_spans = merge_overlaps(
        F.sort_array(F.collect_set(F.struct("start", "end"))), join_touching=True
    )
    return spans.groupBy(ROW_KEY).agg(merged_spans.alias("removed"))


def _find_anchor_runs(
    window: int, anchor_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield runs of consecutive windows sharing an anchor. `recurs` means the run alone proves the anchor repeats."""
    for batch in batches:
        data, offsets = flatten_bytes(batch.column("content"))
        row_id, row_hash, copies = columns_to_numpy(batch, *ROW_KEY, "copies")
        for chunk_start in range(0, len(data) - window + 1, _WINDOWS_AT_ONCE):
            hashes = _substring_hashes(
                data[chunk_start : chunk_start + _WINDOWS_AT_ONCE + window - 1],
                anchor_bytes,
            )
            anchor_pos = sliding_argmin(hashes, window - anchor_bytes + 1)
            anchor_changes = np.flatnonzero(run_start_mask(anchor_pos))
            text_starts = (
                offsets[
                    slice(
                        *np.searchsorted(
                            offsets, [chunk_start, chunk_start + len(anchor_pos)]
                        )
                    )
                ]
                - chunk_start
            )
            bounds = np.append(
                np.union1d(
                    anchor_changes[run_start_mask(hashes[anchor_pos[anchor_changes]])],
                    text_starts,
                ),
                len(anchor_pos),
            )
            num_splits = -(-np.diff(bounds) // _MAX_RUN_WINDOWS)
            first = np.repeat(
                bounds[:-1], num_splits
            ) + _MAX_RUN_WINDOWS * concat_ranges(0, num_splits)
            row_idx = find_segment_indices(offsets, chunk_start + first)
            stop = np.minimum(
                np.append(first[1:], len(anchor_pos)),
                offsets[row_idx + 1] - window + 1 - chunk_start,
            )
            first, stop, row_idx = (
                column[first < stop] for column in (first, stop, row_idx)
            )
            yield pa.record_batch(
                {
                    "row_id": row_id[row_idx],
                    "row_hash": row_hash[row_idx],
                    "anchor": hashes[anchor_pos[first]].view(np.int64),
                    "first": chunk_start + first - offsets[row_idx],
                    "stop": chunk_start + stop - offsets[row_idx],
                    "recurs": (copies[row_idx] > 1)
                    | (anchor_pos[first] != anchor_pos[stop - 1]),
                }
            )


def _substring_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """Hash every substring of `size` bytes using prefix doubling."""
    hashes = mix64(sliding_uint64(data)[:-7].copy())
    prefix_len = 8
    while prefix_len < size:
        step = min(prefix_len, size - prefix_len)
        hashes = (
            hashes[:-step] * (GOLDEN_RATIO_64 + np.uint64(2 * prefix_len))
            + hashes[step:]
        )
        prefix_len += step
    return hashes


def _extract_excerpts(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Extract one excerpt per group of adjacent runs in the same shard, keyed by a 128-bit content hash."""
    for input_batch in batches:
        for begin, end in slice_by_budget(
            byte_lengths(input_batch.column("content")), SLICE_BYTES
        ):
            batch = input_batch[begin:end]
            data, offsets = flatten_bytes(batch.column("content"))
            runs = batch.column("runs")
            row_idx = np.repeat(np.arange(len(batch)), runs.value_lengths())
            first, stop, shard = (
                field.to_numpy() for field in runs.flatten().flatten()
            )
            windows_skipped = stop - np.cumsum(stop - first)
            group_offsets = run_offsets(row_idx, shard, windows_skipped)
            row_idx, shard, first = (
                column[group_offsets[:-1]] for column in (row_idx, shard, first)
            )
            sizes = stop[group_offsets[1:] - 1] - first + window - 1
            contents = [
                data[start : start + size].tobytes()
                for start, size in zip(offsets[row_idx] + first, sizes)
            ]
            keys = np.frombuffer(b"".join(map(xxhash.xxh3_128_digest, contents)), "<i8")
            owner_id, owner_hash, copies = (
                column[row_idx]
                for column in columns_to_numpy(batch, *ROW_KEY, "copies")
            )
            yield pa.record_batch(
                {
                    "owner_id": owner_id,
                    "owner_hash": owner_hash,
                    "offset": first,
                    "row_id": keys[0::2],
                    "row_hash": keys[1::2],
                    "shard": shard,
                    "size": sizes,
                    "copies": copies.astype(np.int64),
                    "content": pa.array(contents, pa.binary()),
                }
            )


def _search_shards(
    window: int, batch: pa.RecordBatch, shard_offsets: np.ndarray
) -> Iterator[pa.RecordBatch]:
    for excerpts, is_repeated, _ in _index_shards(window, batch, shard_offsets):
        yield _windows_to_spans(window, excerpts, is_repeated)[0]


def _deduplicate_within_parts(
    window: int, batch: pa.RecordBatch, part_offsets: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Yield each part's repeated spans (null `content`) and its windows' first occurrences (with `content`)."""
    for excerpts, is_repeated, is_first in _index_shards(window, batch, part_offsets):
        repeated_spans, _ = _windows_to_spans(window, excerpts, is_repeated)
        yield repeated_spans.append_column(
            "content", pa.nulls(len(repeated_spans), pa.binary())
        )
        data, _ = flatten_bytes(excerpts.column("content"))
        first_occurrences, byte_slices = _windows_to_spans(window, excerpts, is_first)
        yield first_occurrences.append_column(
            "content",
            pa.array(
                [data[byte_slice].tobytes() for byte_slice in byte_slices], pa.binary()
            ),
        )


def _index_shards(
    window: int, batch: pa.RecordBatch, shard_offsets: np.ndarray
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Index a few complete shards at a time, yielding (excerpts, is_repeated, is_first).

    The masks mark the start positions of repeated windows and of first occurrences. Windows that cross an excerpt
    boundary have zero weight.
    """
    shard_bytes = np.add.reduceat(batch.column("size").to_numpy(), shard_offsets[:-1])
    for begin, end in slice_by_budget(shard_bytes, _INDEX_BYTES):
        excerpts = batch[shard_offsets[begin] : shard_offsets[end]]
        data, offsets = flatten_bytes(excerpts.column("content"))
        sizes, copies = columns_to_numpy(excerpts, "size", "copies")
        weights = np.zeros(len(data), np.int8)
        weights[concat_ranges(offsets[:-1], sizes - window + 1)] = np.repeat(
            np.minimum(copies, 2), sizes - window + 1
        )
        counts, is_first = count_occurrences(data, weights, window)
        yield excerpts, (counts > 1) & (weights > 0), is_first


def _windows_to_spans(
    window: int, excerpts: pa.RecordBatch, is_start: np.ndarray
) -> tuple[pa.RecordBatch, Iterator[slice]]:
    """Convert runs of marked windows to excerpt-relative `_SPANS` rows and slices of the concatenated excerpt bytes."""
    row_id, row_hash, sizes = columns_to_numpy(excerpts, *ROW_KEY, "size")
    starts, stops = np.flatnonzero(np.diff(is_start, prepend=False)).reshape(-1, 2).T
    offsets = sizes_to_offsets(sizes)
    ends = stops + window - 1
    row_idx = find_segment_indices(offsets, starts)
    spans = pa.record_batch(
        {
            "row_id": row_id[row_idx],
            "row_hash": row_hash[row_idx],
            "start": starts - offsets[row_idx],
            "end": ends - offsets[row_idx],
        }
    )
    return spans, map(slice, starts, ends)
