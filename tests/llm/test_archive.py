from __future__ import annotations

import gzip
import hashlib
import re
import zlib
from collections import Counter
from datetime import datetime
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from riskloom.llm.archive import ContentArchive, build_capture_index
from riskloom.llm.bucketed import write_deduplicated
from riskloom.llm.warc import build_response_records, read_warc_files, write_warc_files
from riskloom.sources.files import locate
from tests.llm.samples import to_multiset, create_test_df, generate_text

PAGES_SCHEMA = "page_id long, url string, html string"
CAPTURED_AT = datetime(2025, 1, 2, 3, 4, 5)
# Synthetic records mimicking another tool's output, with unusual spacing and case and a non-UTF-8 HTTP header.
EXTERNAL_WARC_RECORDS = [
    b"WARC/1.0\r\nwarc-type:  warcinfo\r\ncontent-length:4\r\n\r\na: b\r\n\r\n",
    b"WARC/1.0\r\nWARC-Type: response\r\nContent-Type: application/http\r\nContent-Length: 27\r\n\r\n"
    b"HTTP/1.0 200 OK\r\nX: \xe9\r\n\r\n\xff\x00\r\n\r\n",
]


def members(warc_dir):
    for file in warc_dir.glob("*.warc.gz"):
        remaining = file.read_bytes()
        while remaining:
            decompressor = zlib.decompressobj(31)
            yield decompressor.decompress(remaining)
            assert decompressor.eof
            remaining = decompressor.unused_data


def test_revisit_records_and_round_trip_on_edge_cases(spark, tmp_path):
    hot_html = generate_text(1, 100)
    warc_like_html = "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\0"
    htmls = [
        None,
        "",
        "x" * 99,
        "x" * 99,
        "é" * 50,
        "é" * 50,
        warc_like_html,
        "long " * 3_500_000,
    ]
    rows = [(n, f"http://a.example/{n}", html) for n, html in enumerate(htmls)]
    rows += [(n, None, hot_html) for n in range(60, 19, -1)] + [
        (20, None, hot_html),
        (None, "a\r\nWARC-Page-ID: 1", hot_html),
    ]
    records_df = build_response_records(
        create_test_df(spark, rows, PAGES_SCHEMA), CAPTURED_AT
    )
    ContentArchive.create(records_df, str(tmp_path))
    archive = ContentArchive.open(spark, str(tmp_path))
    assert archive.payloads.count() == 6
    assert to_multiset(
        archive.records().select("head", F.md5("payload"))
    ) == to_multiset(records_df.select("head", F.md5("payload")))

    write_warc_files(archive.deduplicated_records(), f"{tmp_path}/warc")
    refers_to = [4 if n == 5 else None for n in range(8)] + [20] * 41 + [None, 20]
    payloads = [(html or "").encode() for _, _, html in rows]
    assert to_multiset(
        build_capture_index(read_warc_files(spark, f"{tmp_path}/warc"))
    ) == to_multiset(
        (
            row[0],
            len(payload),
            hashlib.sha256(payload).hexdigest(),
            "revisit" if original_id else "response",
            original_id,
        )
        for row, payload, original_id in zip(rows, payloads, refers_to)
    )
    gzip_members = [member for member in members(tmp_path / "warc") if member]
    assert len(gzip_members) == len(rows) and all(
        member.startswith(b"WARC/1.1\r\n") for member in gzip_members
    )
    assert sum(hot_html.encode() in member for member in gzip_members) == 1


def test_reconstruction_does_not_shuffle_payloads(
    spark, tmp_path, monkeypatch, no_broadcasts
):
    monkeypatch.setattr("riskloom.llm.archive.TASK_BYTES", 10_000)
    records_df = build_response_records(
        create_test_df(
            spark, [(n, None, generate_text(n, 100)) for n in range(50)], PAGES_SCHEMA
        ),
        CAPTURED_AT,
    )
    archive_dir = tmp_path / "it's an archive"
    ContentArchive.create(records_df, str(archive_dir))
    archive = ContentArchive.open(spark, str(archive_dir))
    assert to_multiset(archive.records()) == to_multiset(records_df)
    plan = archive.records()._jdf.queryExecution().executedPlan().toString()
    assert "Bucketed: true" in plan and not re.search(
        r"Exchange.*\n.*(Filter.*\n.*)?FileScan.*Bucketed: true", plan
    )
    bucket_ids = [
        re.search(r"_(\d+)\.c000", file.name)[1]
        for file in archive_dir.glob("payloads/*.parquet")
    ]
    assert len(bucket_ids) == len(set(bucket_ids)) > 3
    assert not [table for table in spark.catalog.listTables() if not table.isTemporary]


def test_reconstruction_distributes_hot_payload_across_tasks(
    spark, tmp_path, monkeypatch, no_broadcasts
):
    monkeypatch.setattr("riskloom.llm.archive.TASK_BYTES", 10_000)
    hot_html = generate_text(0, 100)
    records_df = build_response_records(
        create_test_df(
            spark,
            [(n, None, hot_html if n % 4 else str(n)) for n in range(400)],
            PAGES_SCHEMA,
        ),
        CAPTURED_AT,
    )
    archive = ContentArchive.create(records_df, str(tmp_path))
    reconstructed = (
        archive.records().withColumn("task", F.spark_partition_id()).collect()
    )
    assert to_multiset(row[:2] for row in reconstructed) == to_multiset(records_df)
    assert (
        max(
            Counter(
                row.task for row in reconstructed if row.payload == hot_html.encode()
            ).values()
        )
        < 100
    )


def test_existing_archive_is_not_overwritten(spark, tmp_path):
    records_df = build_response_records(
        create_test_df(spark, [(1, None, "first")], PAGES_SCHEMA), CAPTURED_AT
    )
    ContentArchive.create(records_df, str(tmp_path))
    with pytest.raises(PySparkException, match="already exists"):
        ContentArchive.create(records_df, str(tmp_path))
    with pytest.raises(PySparkException, match="non-empty"):
        write_deduplicated(spark.range(1), f"{tmp_path}/payloads", "id", 1)
    assert to_multiset(
        ContentArchive.open(spark, str(tmp_path)).records()
    ) == to_multiset(records_df)


def test_external_records_round_trip_byte_for_byte(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in/plain.warc").write_bytes(b"".join(EXTERNAL_WARC_RECORDS))
    (tmp_path / "in/packed.warc.gz").write_bytes(
        b"".join(map(gzip.compress, EXTERNAL_WARC_RECORDS))
    )
    archive = ContentArchive.create(
        read_warc_files(spark, f"{tmp_path}/in"), f"{tmp_path}/archive"
    )
    write_warc_files(archive.records(), f"{tmp_path}/out")
    assert sorted(members(tmp_path / "out")) == sorted(EXTERNAL_WARC_RECORDS * 2)


def test_raises_on_corrupt_data(spark, tmp_path):
    # The payloads and the file below are corrupted on purpose.
    records_df = build_response_records(
        create_test_df(spark, [(1, "http://a.example/", "content")], PAGES_SCHEMA),
        CAPTURED_AT,
    )
    with pytest.raises(PySparkException, match="declares another digest"):
        ContentArchive.create(
            records_df.withColumn("payload", F.lit(b"other")), f"{tmp_path}/refused"
        )
    archive = ContentArchive.create(records_df, f"{tmp_path}/archive")
    for payloads_df in (
        archive.payloads.withColumn("payload", F.lit(b"other")),
        archive.payloads.filter("digest = ''"),
    ):
        with pytest.raises(PySparkException, match="lost or damaged"):
            ContentArchive(archive.heads, payloads_df).records().collect()
    (tmp_path / "cut.warc").write_bytes(EXTERNAL_WARC_RECORDS[1][:-9])
    with pytest.raises(PySparkException, match="cut.warc is damaged"):
        read_warc_files(spark, f"{tmp_path}/cut.warc").collect()


def test_splits_large_partition_into_multiple_files(spark, tmp_path):
    records_df = build_response_records(
        create_test_df(spark, [(n, None, str(n)) for n in range(5)], PAGES_SCHEMA),
        CAPTURED_AT,
    )
    write_warc_files(records_df.coalesce(1), f"{tmp_path}/warc", records_per_file=2)
    assert len(list(tmp_path.glob("warc/*.warc.gz"))) == 3
    assert to_multiset(read_warc_files(spark, f"{tmp_path}/warc")) == to_multiset(
        records_df
    )


def test_raises_when_file_rename_fails(spark, tmp_path, monkeypatch):
    def locate_with_failing_rename(session, path):
        file_system, location = locate(session, path)
        return (
            SimpleNamespace(listStatus=file_system.listStatus, rename=lambda *_: False),
            location,
        )

    monkeypatch.setattr("riskloom.llm.warc.locate", locate_with_failing_rename)
    with pytest.raises(OSError, match="Could not rename"):
        write_warc_files(
            build_response_records(
                create_test_df(spark, [(1, None, "x")], PAGES_SCHEMA), CAPTURED_AT
            ),
            f"{tmp_path}/warc",
        )


def test_empty_input(spark, tmp_path):
    archive = ContentArchive.create(
        build_response_records(create_test_df(spark, [], PAGES_SCHEMA), CAPTURED_AT),
        str(tmp_path),
    )
    write_warc_files(archive.deduplicated_records(), f"{tmp_path}/warc")
    assert (
        build_capture_index(read_warc_files(spark, f"{tmp_path}/warc")).collect() == []
    )
