"""Build, read and write WARC 1.1 records and files.

Each record is a row with `head` (the raw WARC and HTTP header bytes preceding the payload) and `payload`.
"""

from __future__ import annotations

import gzip
import io
import re
from collections.abc import Iterator, Mapping
from datetime import datetime
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.execution import SLICE_BYTES, map_batches, sliced_udf
from riskloom.sources.files import locate

PAGE_ID_FIELD = "WARC-Page-ID"
# Profile URI that the WARC spec defines for revisit records with an identical payload.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BLANK_LINE = b"\r\n\r\n"
_CONTENT_LENGTH = re.compile(rb"(?i)\r\nContent-Length:[ \t]*([0-9]+)")
_HTTP_CONTENT_TYPE = re.compile(rb"(?i)\r\nContent-Type:[ \t]*application/http")


def warc_header(head: Column) -> Column:
    """Extract the version line and WARC fields, excluding the trailing blank line."""
    return F.substring_index(head.cast("string"), _BLANK_LINE.decode(), 1)


def get_warc_field(head: Column, name: str) -> Column:
    """Return the value of a WARC field, or null if it is missing."""
    return F.get(
        F.regexp_extract_all(
            warc_header(head), F.lit(rf"(?i)\r\n{name}:[ \t]*([^\r]*)"), 1
        ),
        0,
    )


def build_response_records(pages: DataFrame, captured_at: datetime) -> DataFrame:
    """Build one response record per (page_id, url, html) row, with the UTF-8 encoded html as its payload.

    Null html becomes an empty payload, a null url becomes `about:blank`, and a null page_id omits that field.
    Line breaks, tabs and spaces in a url are percent-encoded. Duplicate rows produce identical records.
    Other columns are ignored.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    url = F.coalesce("url", F.lit("about:blank"))
    for unsafe_char in "\r\n\t ":
        url = F.replace(url, F.lit(unsafe_char), F.lit(f"%{ord(unsafe_char):02X}"))
    digest = F.sha2(payload, 256).alias("digest")
    prepared_pages = pages.select(
        "page_id", url.alias("url"), payload.alias("payload"), digest
    )
    http_fields = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": F.length("payload"),
    }
    http_header = _build_header(F.lit("HTTP/1.1 200 OK"), http_fields)
    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": _record_id(
            F.to_json(
                F.struct("page_id", "url", "digest", F.lit(captured_at.isoformat()))
            )
        ),
        "WARC-Date": f"{captured_at:%Y-%m-%dT%H:%M:%SZ}",
        "WARC-Target-URI": F.col("url"),
        "WARC-Payload-Digest": F.concat(F.lit("sha256:"), "digest"),
        PAGE_ID_FIELD: F.col("page_id"),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": F.length(http_header) + F.length("payload"),
    }
    return prepared_pages.select(
        F.concat(_build_header(F.lit("WARC/1.1"), fields), http_header).alias("head"),
        "payload",
    )


def build_revisit_head(
    head: Column, sequence_number: Column, original_fields: Mapping[str, Column]
) -> Column:
    """Convert a response's head into a complete revisit record referring to the record with `original_fields`."""
    http_header = F.substring(
        head, F.octet_length(warc_header(head)) + len(_BLANK_LINE) + 1, F.length(head)
    )
    replaced_fields_pattern = (
        r"(?i)\r\n(?:WARC-Type|WARC-Record-ID|WARC-Block-Digest|Content-Length):[^\r]*"
    )
    fields = {
        "WARC-Type": "revisit",
        "WARC-Record-ID": _record_id(
            F.concat_ws(" ", get_warc_field(head, "WARC-Record-ID"), sequence_number)
        ),
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": original_fields["WARC-Record-ID"],
        "WARC-Refers-To-Target-URI": original_fields["WARC-Target-URI"],
        "WARC-Refers-To-Date": original_fields["WARC-Date"],
        "Content-Length": F.length(http_header),
    }
    return F.concat(
        _build_header(
            F.regexp_replace(warc_header(head), replaced_fields_pattern, ""), fields
        ),
        http_header,
    )


def write_warc_files(
    records: DataFrame, output_dir: str, records_per_file: int = 20_000
) -> None:
    """Write records to a new directory of .warc.gz files, with one gzip member per record.

    Files are capped at `records_per_file` records, because a reader task holds an entire compressed file in memory.

    Uses Spark's text writer, which supports every file system and commits retried tasks exactly once.
    It always appends a line separator, so the separator supplies the trailing zero byte of each gzip member.
    """
    spark = records.sparkSession
    record = F.concat("head", F.coalesce("payload", F.lit(b"")), F.lit(_BLANK_LINE))
    compress_udf = sliced_udf(spark, _gzip_members, "binary")
    members = records.filter(F.isnotnull("head")).select(
        compress_udf(record).cast("string")
    )
    members.write.option("maxRecordsPerFile", records_per_file).text(
        output_dir, compression="none", lineSep="\0"
    )
    file_system, output_path = locate(spark, output_dir)
    for path in (status.getPath() for status in file_system.listStatus(output_path)):
        target_path = locate(spark, path.toString().removesuffix(".txt") + ".warc.gz")[
            1
        ]
        # Hadoop signals a failed rename only through its return value, and readers would silently skip the file.
        if path.getName().endswith(".txt") and not file_system.rename(
            path, target_path
        ):
            raise OSError(
                f"Could not rename {path.toString()} to {target_path.getName()}."
            )


def read_warc_files(spark: SparkSession, path: str) -> DataFrame:
    """Read records from all .warc and .warc.gz files.

    Each task holds one compressed file in memory. A corrupt file raises an error.
    """
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.{warc,warc.gz}")
        .load(path)
    )
    return map_batches(
        files.select("path", "content"), _parse_files, "head binary, payload binary"
    )


def parse_records(stream: BinaryIO) -> Iterator[tuple[bytes, bytes]]:
    """Yield (head, payload) for each record. Records are length-delimited, so payloads may contain any bytes."""
    while version := stream.readline():
        lines = [version]
        while lines[-1] not in (b"\r\n", b""):
            lines.append(stream.readline())
        header = b"".join(lines)
        if not header.startswith(b"WARC/") or not (
            length := _CONTENT_LENGTH.search(header)
        ):
            raise ValueError(f"Not a WARC header: {header[:60]!r}")
        block = stream.read(int(length[1]))
        if stream.read(len(_BLANK_LINE)) != _BLANK_LINE:
            raise ValueError("A record is cut off or longer than it declares.")
        http_header = (
            b"".join(block.partition(_BLANK_LINE)[:2])
            if _HTTP_CONTENT_TYPE.search(header)
            else b""
        )
        yield header + http_header, block[len(http_header) :]


def _build_header(first_lines: Column, fields: Mapping[str, Column | str]) -> Column:
    """Serialize the header lines and a terminating blank line to bytes, omitting null fields."""
    lines = (
        F.concat(F.lit(f"{name}: "), F.lit(value).cast("string"))
        for name, value in fields.items()
    )
    return F.concat_ws("\r\n", first_lines, *lines, F.lit("\r\n")).cast("binary")


def _record_id(name: Column) -> Column:
    """Build a deterministic, name-based UUID so that task retries write the same ID."""
    return F.regexp_replace(
        F.md5(name), "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _gzip_members(records: pa.Array) -> pa.Array:
    """Gzip each record and drop the last byte, which is the high byte of the uncompressed size.

    That byte is nonzero for records of 16 MB or more, so an empty member is appended to make the dropped byte zero.
    """
    members = (
        gzip.compress(record, compresslevel=6, mtime=0)
        for record in records.to_pylist()
    )
    return pa.array(
        [
            (member + gzip.compress(b"", mtime=0) if member[-1] else member)[:-1]
            for member in members
        ]
    )


def _parse_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema({"head": pa.binary(), "payload": pa.binary()})
    for batch in batches:
        for path, content in zip(*batch.columns):
            stream = pa.BufferReader(content.as_buffer())
            if path.as_py().endswith(".gz"):
                stream = pa.CompressedInputStream(stream, "gzip")
            records, buffered_bytes = [], 0
            try:
                for head, payload in parse_records(
                    io.BufferedReader(stream, SLICE_BYTES)
                ):
                    records.append({"head": head, "payload": payload})
                    if (
                        buffered_bytes := buffered_bytes + len(head) + len(payload)
                    ) > SLICE_BYTES:
                        yield pa.RecordBatch.from_pylist(records, schema)
                        records, buffered_bytes = [], 0
            except (OSError, ValueError) as error:
                raise ValueError(f"{path} is damaged: {error}") from error
            yield pa.RecordBatch.from_pylist(records, schema)
