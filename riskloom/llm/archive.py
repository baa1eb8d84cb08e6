"""A content-addressed web archive. Each payload is stored once, keyed by SHA-256 and separate from the headers."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.bucketed import read_bucketed, write_deduplicated
from riskloom.llm.execution import broadcast_if_small, materialize, write_table
from riskloom.llm.tiles import block_count, assign_block
from riskloom.llm.warc import PAGE_ID_FIELD, get_warc_field, build_revisit_head
from riskloom.session import shuffle_partitions

# Target bytes of reconstructed records per task. A task handles one bucket, or one salted split of a hot digest.
TASK_BYTES = 32 << 20

_ORIGINAL_RECORD_FIELDS = ("WARC-Record-ID", "WARC-Target-URI", "WARC-Date")


@dataclass(frozen=True)
class ContentArchive:
    """An archive backed by the tables `heads` (serial, head, digest, payload_bytes) and `payloads` (digest, payload).

    Payloads are bucketed by digest, so reconstruction shuffles only the headers and a digest lookup reads one file.
    """

    heads: DataFrame
    payloads: DataFrame

    @classmethod
    def create(cls, records: DataFrame, path: str) -> ContentArchive:
        """Write (head, payload) records to a new directory. Fail if a payload does not match its declared SHA-256.

        Null payloads are stored as empty, duplicate records are preserved, and empty input yields an empty archive.
        Payloads are shuffled only once, after map-side deduplication.
        """
        payload = F.coalesce("payload", F.lit(b""))
        hashed_df = records.select(
            "head", payload.alias("payload"), F.sha2(payload, 256).alias("digest")
        )
        declared_digest = F.regexp_extract(
            get_warc_field(F.col("head"), "WARC-Payload-Digest"),
            r"^sha256:(\p{XDigit}{64})$",
            1,
        )
        is_mismatch = (declared_digest != "") & (
            F.lower(declared_digest) != F.col("digest")
        )
        digest = _raise_if(is_mismatch, "A head declares another digest than", "digest")
        serial = F.monotonically_increasing_id().alias("serial")
        payload_bytes = F.length("payload").cast("long").alias("payload_bytes")
        heads_df = write_table(
            hashed_df.select(serial, "head", digest, payload_bytes), f"{path}/heads"
        )

        num_buckets = heads_df.agg(_required_task_count()).first()[0] or 1
        write_deduplicated(
            hashed_df.select("digest", "payload"),
            f"{path}/payloads",
            "digest",
            num_buckets,
        )
        return cls.open(records.sparkSession, path)

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> ContentArchive:
        payloads_df = read_bucketed(
            spark, f"{path}/payloads", "digest", "digest string, payload binary"
        )
        return cls(spark.read.parquet(f"{path}/heads"), payloads_df)

    def records(self) -> DataFrame:
        """Reconstruct the original records byte for byte. Fail on a missing payload or a digest mismatch."""
        return self._with_payloads(self.heads)

    def deduplicated_records(self, min_payload_bytes: int = 100) -> DataFrame:
        """Return the records, replacing responses with duplicate payloads by WARC revisits of the first response.

        The first response has the smallest page id, with nulls last; on a tie, exactly one record stays a response.
        Payloads under `min_payload_bytes` are not deduplicated, as they are cheaper to repeat than to reference.
        """
        head = F.col("head")
        is_eligible = get_warc_field(head, "WARC-Type").eqNullSafe("response") & (
            F.col("payload_bytes") >= min_payload_bytes
        )
        original_fields = (
            get_warc_field(head, name).alias(name) for name in _ORIGINAL_RECORD_FIELDS
        )
        sort_key = F.struct(
            page_id(head).isNull().alias("unnamed"),
            page_id(head).alias("page_id"),
            *original_fields,
            "serial",
        )
        first_response = F.min(sort_key).alias("first")
        originals_df = (
            self.heads.filter(is_eligible)
            .groupBy("digest")
            .agg(first_response, F.count("*").alias("count"))
        )
        originals_df = materialize(originals_df.filter("count > 1"))
        joined_df = self.heads.join(
            broadcast_if_small(originals_df, 160 + F.octet_length(F.to_json("first"))),
            "digest",
            "left",
        )
        is_revisit = is_eligible & F.coalesce(
            F.col("serial") != F.col("first.serial"), F.lit(False)
        )
        revisit_head = build_revisit_head(
            head,
            F.col("serial"),
            {name: F.col("first")[name] for name in _ORIGINAL_RECORD_FIELDS},
        )
        revisits_df = joined_df.filter(is_revisit).select(revisit_head, F.lit(b""))
        return self._with_payloads(joined_df.filter(~is_revisit)).union(revisits_df)

    def _with_payloads(self, heads_df: DataFrame) -> DataFrame:
        """Join headers to the bucketed payloads, using a salted join for hot digests that would overload a task."""
        num_salts = F.least(_required_task_count(), F.count("*")).alias("shares")
        hot_keys_df = broadcast_if_small(
            materialize(heads_df.groupBy("digest").agg(num_salts).filter("shares > 1")),
            96,
        )
        joined_df = heads_df.join(hot_keys_df, "digest", "left_anti").join(
            self.payloads, "digest", "left"
        )
        if hot_keys_df.count():
            joined_df = joined_df.unionByName(
                self._join_in_shares(heads_df, hot_keys_df)
            )
        is_corrupt = ~F.sha2("payload", 256).eqNullSafe(F.col("digest"))
        return joined_df.select(
            "head",
            _raise_if(
                is_corrupt, "The archive has lost or damaged the payload", "payload"
            ),
        )

    def _join_in_shares(self, heads_df: DataFrame, hot_keys_df: DataFrame) -> DataFrame:
        num_salts = F.col("shares")
        join_keys = ["digest", "share"]
        replicated_df = self.payloads.join(hot_keys_df, "digest").withColumn(
            "share", F.explode(F.sequence(F.lit(0), num_salts - 1))
        )
        salted_df = heads_df.join(hot_keys_df, "digest").withColumn(
            "share", assign_block("serial", num_salts).cast("long")
        )
        # Set an explicit partition count: headers are so small that AQE would otherwise coalesce the salted partitions.
        salted_df = salted_df.repartition(
            shuffle_partitions(heads_df.sparkSession), *join_keys
        )
        return salted_df.join(replicated_df, join_keys, "left").drop("share", "shares")


def page_id(head: Column) -> Column:
    return get_warc_field(head, PAGE_ID_FIELD).try_cast("long")


def build_capture_index(records: DataFrame) -> DataFrame:
    """Return page_id, payload_bytes, payload_digest, record_type and refers_to for each record.

    Size and digest are computed from the payload itself. A revisit takes them from the record it references, whose
    page id is `refers_to`. They are null if that record is missing.
    """
    head = F.col("head")
    metadata_df = materialize(
        records.select(
            page_id(head).alias("page_id"),
            F.length("payload").cast("long").alias("payload_bytes"),
            F.sha2("payload", 256).alias("payload_digest"),
            get_warc_field(head, "WARC-Type").alias("record_type"),
            get_warc_field(head, "WARC-Record-ID").alias("record_id"),
            get_warc_field(head, "WARC-Refers-To").alias("original_id"),
        )
    )
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    payload_columns = ["payload_bytes", "payload_digest"]
    non_revisits_df = metadata_df.filter(~is_revisit)
    originals_df = non_revisits_df.select(
        F.col("record_id").alias("original_id"),
        F.col("page_id").alias("refers_to"),
        *payload_columns,
    )
    originals_df = materialize(originals_df.dropDuplicates(["original_id"]))
    revisits_df = (
        metadata_df.filter(is_revisit)
        .drop(*payload_columns)
        .join(originals_df, "original_id", "left")
    )
    index_df = non_revisits_df.unionByName(revisits_df, allowMissingColumns=True)
    return index_df.select("page_id", *payload_columns, "record_type", "refers_to")


def _required_task_count() -> Column:
    return block_count(
        F.sum(F.zeroifnull(F.length("head")) + F.col("payload_bytes")), TASK_BYTES
    )


def _raise_if(condition: Column, message: str, column: str) -> Column:
    error = F.raise_error(F.concat_ws(" ", F.lit(message), "digest"))
    return F.when(condition, error).otherwise(F.col(column)).alias(column)
