"""A log-structured table for streaming appends and key lookups, whose cost scales with batch size, not table size.

Each micro-batch is written as a new Parquet segment, hash-bucketed by key with a bucket count based on its size.
A lookup reads only the buckets for its keys. A new segment is compacted with the most recent ones as long as they
are not much larger, which keeps both the segment count and write amplification logarithmic.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from itertools import count
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.operators.skew import MAX_BROADCAST_ROWS
from riskloom.session import checkpoint
from riskloom.sources import files
from riskloom.sources.sinks import distinct_values, read_folders, replace_table

BUCKET_ROWS_SETTING = "spark.riskloom.bucketRows"
BUCKET_ROWS = 100_000
MAX_BUCKETS = 1 << 16


class _Segment(NamedTuple):
    slot: int
    rows: int
    buckets: int


@dataclass(frozen=True)
class KeyedLog:
    """A segmented Parquet table bucketed by `key`.

    `merge` reduces the rows for each key, e.g. to the latest record. It is applied on compaction and on read.
    """

    spark: SparkSession
    path: str
    schema: str
    key: str
    merge: Callable[[DataFrame], DataFrame] = lambda df: df

    @classmethod
    def publish(cls, df: DataFrame, path: str, key: str) -> None:
        """Publish a read-only lookup table. Readers see the previous version until the new one is complete."""
        log = cls(df.sparkSession, path, df.schema.toNullable().toDDL(), key)
        log._write(df, None, protected=log._segments(), kept=[])

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> KeyedLog:
        manifest = files.read_json(spark, f"{path}/segments.json")
        return cls(spark, path, manifest["schema"], manifest["key"])

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Append a micro-batch. Segments from earlier batches stay intact, so a replay replaces only its own rows."""
        previous_segments = self._segments(batch_id)
        self._write(
            df, batch_id, protected=previous_segments, kept=list(previous_segments)
        )

    def rows(self) -> DataFrame:
        return self.merge(self._read(self._segments()))

    def lookup(
        self, requested_df: DataFrame, before_batch: int | None = None
    ) -> DataFrame:
        """Return the rows whose key appears in `requested_df`.

        `requested_df` is evaluated several times, so pass a stored table or a checkpointed DataFrame.
        """
        if not (segments := self._segments(before_batch)):
            return self._read([])
        keys_df = requested_df.select(self.key)
        max_buckets = max(segment.buckets for segment in segments)
        bucket_ids = (
            distinct_values(keys_df.select(self._bucket(max_buckets)), "bucket")
            if max_buckets > 1
            else None
        )
        keys_df = (
            F.broadcast(keys_df)
            if keys_df.count() <= MAX_BROADCAST_ROWS
            else keys_df.distinct()
        )
        stored_df = self._read(segments, bucket_ids)
        return self.merge(stored_df.join(keys_df, self.key, "left_semi")).select(
            *stored_df.columns
        )

    def _write(
        self,
        df: DataFrame,
        batch_id: int | None,
        protected: list[_Segment],
        kept: list[_Segment],
    ) -> None:
        df = checkpoint(df)
        if row_count := df.count():
            while kept and kept[-1].rows <= 2 * row_count:
                df = df.unionByName(self._read(kept[-1:]))
                row_count = row_count + kept.pop().rows
            rows_per_bucket = int(
                self.spark.conf.get(BUCKET_ROWS_SETTING, str(BUCKET_ROWS))
            )
            num_buckets = min(
                MAX_BUCKETS, 1 << (row_count // rows_per_bucket).bit_length()
            )
            slot = next(
                slot
                for slot in count()
                if all(segment.slot != slot for segment in protected)
            )
            bucketed_df = self.merge(df).select("*", self._bucket(num_buckets))
            written_df = replace_table(bucketed_df, f"{self.path}/{slot}", "bucket")
            kept.append(
                _Segment(
                    slot,
                    row_count if len(kept) == len(protected) else written_df.count(),
                    num_buckets,
                )
            )
        manifest = {
            "schema": self.schema,
            "key": self.key,
            "batch_id": batch_id,
            "before": protected,
            "after": kept,
        }
        files.write_json(self.spark, f"{self.path}/segments.json", manifest)

    def _segments(self, before_batch: int | None = None) -> list[_Segment]:
        if not files.exists(self.spark, f"{self.path}/segments.json"):
            return []
        manifest = files.read_json(self.spark, f"{self.path}/segments.json")
        is_replay = before_batch is not None and before_batch == manifest["batch_id"]
        return [
            _Segment(*segment)
            for segment in manifest["before" if is_replay else "after"]
        ]

    def _read(
        self, segments: Iterable[_Segment], bucket_ids: list[int] | None = None
    ) -> DataFrame:
        """Read `segments`, optionally pruned to `bucket_ids`.

        Bucket counts are powers of two, so an ID based on the highest count maps to one bucket in every segment.
        """
        bucket_paths = {
            f"{self.path}/{segment.slot}/bucket={bucket % segment.buckets}"
            for segment in segments
            for bucket in (range(segment.buckets) if bucket_ids is None else bucket_ids)
        }
        return read_folders(self.spark, sorted(bucket_paths), self.schema)

    def _bucket(self, num_buckets: int) -> Column:
        return (
            F.pmod(F.xxhash64(self.key), F.lit(num_buckets)).cast("int").alias("bucket")
        )
