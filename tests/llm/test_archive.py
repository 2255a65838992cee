"""Tests for WARC records, WARC files and the content-addressed archive. All pages and crawls are synthetic."""

import base64
import gzip
import hashlib
import io
import re
import zlib
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from sectorflow.llm import archive, jobs, warc
from sectorflow.llm.archive import ContentArchive
from sectorflow.llm.statements import ARCHIVED_PAGES_SQL
from sectorflow.sources.filesystem import Folder
from tests.compare import (
    assert_same_rows,
    snapshot_file_stats,
    get_executed_plan,
    collect_rows,
    run_query,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, prose, table, with_conflicting_columns

PAGES_SCHEMA = "page_id long, url string, html string"


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(record_id: int, warc_type: str, block: bytes, *fields: str) -> bytes:
    lines = [
        "WARC/1.0",
        f"warc-type:\t{warc_type}",
        f"WARC-Record-ID: <urn:x:{record_id}>",
        *fields,
    ]
    return (
        "\r\n".join([*lines, f"content-length: {len(block)}", "", ""]).encode("latin-1")
        + block
        + b"\r\n\r\n"
    )


def split_gzip_members(content: bytes) -> list[bytes]:
    members = []
    while content:
        members.append((decompressor := zlib.decompressobj(31)).decompress(content))
        content = decompressor.unused_data
    return members


@pytest.mark.parametrize("revisit_from", [0, 4])
def test_duplicate_payloads_become_revisits_of_highest_page_id(
    spark, out_dir, revisit_from
):
    texts = [
        *EDGE_CASE_TEXTS,
        "a\r\n\r\nWARC/1.1\r\nWARC-Type: revisit\r\n\r\n",
        prose(Random(1), 300_000),
    ]
    urls = [None, "", "http://a.test/é x\r\nPage-ID: 7\r\n\r\n"]
    rows = [
        (i - 5, urls[i % 3], text)
        for i, text in enumerate(texts * 2 + ["hot!"] * 50 + ["alone"])
    ]
    rows += [rows[0], rows[-1], (None, "http://a.test/", "one")]
    store = ContentArchive(spark, out_dir)
    store.add(
        warc.build_response_records(
            with_conflicting_columns(
                table(spark, PAGES_SCHEMA, rows), "head", "payload", "uri"
            )
        ),
        revisit_from,
    )
    expected = []
    for page_id, _, html in rows:
        payload = (html or "").encode()
        max_id = max(
            other_id
            for other_id, _, other_html in rows
            if (other_html or "") == (html or "") and other_id is not None
        )
        type_and_ref = (
            ("revisit", max_id)
            if page_id != max_id and len(payload) >= revisit_from
            else ("response", None)
        )
        expected.append((page_id, len(payload), digest(payload), *type_and_ref))
    assert_same_rows(warc.list_captures(store.records()), expected)
    distinct = {html.encode() for *_, html in rows if html}
    assert_same_rows(
        store.payloads.read(),
        [(hashlib.sha256(payload).digest(), payload) for payload in distinct],
    )


def test_sample_archive_matches_sql_and_exports_valid_warc(
    spark, sample_dir, out_dir, tmp_path
):
    assert_same_rows(
        jobs.archived_pages(spark, sample_dir, out_dir),
        run_query(sample_dir, ARCHIVED_PAGES_SQL)[1],
    )
    pages = pq.read_table(f"{sample_dir}/pages.parquet")
    duplicate_df = table(
        spark, PAGES_SCHEMA, [(-1, "http://later.test/", pages["html"][0].as_py())]
    )
    ContentArchive(spark, out_dir / "archive").add(
        warc.build_response_records(duplicate_df), revisit_from=0
    )
    files = collect_rows(jobs.export_warc(spark, out_dir, tmp_path / "files"), "file")
    records = {}
    for member in (
        member
        for (name,) in files
        for member in split_gzip_members((tmp_path / "files" / name).read_bytes())
    ):
        header, block = member.removesuffix(b"\r\n\r\n").split(b"\r\n\r\n", 1)
        version, *lines = header.decode().split("\r\n")
        fields = dict(line.split(": ", 1) for line in lines)
        assert (
            version == "WARC/1.1"
            and len(fields) == len(lines)
            and int(fields["Content-Length"]) == len(block)
        )
        assert re.fullmatch(
            r"<urn:uuid:\w{8}-\w{4}-3\w{3}-8\w{3}-\w{12}>", fields["WARC-Record-ID"]
        )
        records[fields["WARC-Record-ID"]] = fields, block.split(b"\r\n\r\n", 1)[1]
    assert len(records) == 1 + len(pages)
    (revisit, body), *_ = (
        entry for entry in records.values() if entry[0]["Page-ID"] == "-1"
    )
    response, payload = records[revisit["WARC-Refers-To"]]
    assert (revisit["WARC-Type"], revisit["WARC-Profile"], body) == (
        "revisit",
        warc.IDENTICAL_PAYLOAD_PROFILE,
        b"",
    )
    assert (
        revisit["WARC-Payload-Digest"]
        == response["WARC-Payload-Digest"]
        == f"sha1:{digest(payload)}"
    )
    assert revisit["WARC-Refers-To-Target-URI"] == response["WARC-Target-URI"]


def test_external_warc_records_round_trip_byte_for_byte(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(archive, "COPIES_PER_TASK", 10)
    content_type = "Content-Type: application/http;msgtype=response"
    image = Random(2).randbytes(5000)
    first_batch = [
        record(0, "warcinfo", b"software: x\r\n\r\nmore", "Note: caf\xe9 \xff"),
        record(
            1,
            "response",
            b"HTTP/1.0 200 \xe9\r\n\r\n" + image,
            content_type,
            f"WARC-Payload-Digest: sha1:{digest(image)}",
        ),
        record(
            2,
            "response",
            b"HTTP/1.0 200 OK\r\n\r\nother",
            content_type,
            f"WARC-Payload-Digest: sha1:{digest(image)}",
        ),
        record(3, "request", b"GET / HTTP/1.0", content_type),
        record(4, "metadata", b""),
    ]
    second_batch = [record(record_id, "resource", image) for record_id in range(5, 100)]
    (crawl_dir := tmp_path / "a crawl").mkdir()
    (crawl_dir / "a.warc").write_bytes(b"".join(first_batch))
    out_dir = tmp_path / "an archive"
    jobs.import_warc(spark, crawl_dir, out_dir)
    (crawl_dir / "b.warc.gz").write_bytes(b"".join(map(gzip.compress, second_batch)))
    assert_same_rows(
        jobs.import_warc(spark, crawl_dir, out_dir),
        [("a.warc", 5, 1), ("b.warc.gz", 95, 0)],
    )
    stats_before = snapshot_file_stats(out_dir)
    jobs.import_warc(spark, crawl_dir, out_dir)
    store = ContentArchive(spark, out_dir / "archive")
    assert (
        snapshot_file_stats(out_dir) == stats_before
        and store.payloads.read().count() == 3
    )
    assert (
        warc.write_files(
            store.records(), tmp_path / "the files", file_bytes=20_000
        ).count()
        > 20
    )
    (tmp_path / "the files" / "of a lost task.warc.gz").write_bytes(b"half")
    reloaded = sorted(collect_rows(warc.read_files(spark, tmp_path / "the files")))
    assert [
        head + payload + b"\r\n\r\n" for _, _, head, payload in reloaded
    ] == first_batch + second_batch
    assert not spark.catalog.listTables(pattern="payloads_*")


@pytest.mark.parametrize(
    "content",
    [b"<html>", record(0, "resource", b"abc")[:-5], b"WARC/1.1\r\nNote: x\r\n\r\n"],
)
def test_malformed_record_raises(content):
    with pytest.raises(ValueError, match="record 1 is damaged"):
        list(warc.split_records(io.BytesIO(record(0, "resource", b"fine") + content)))


def test_payload_read_avoids_shuffle_and_detects_corruption(spark, out_dir):
    store = ContentArchive(spark, out_dir)
    assert collect_rows(store.records()) == []
    store.add(
        warc.build_response_records(table(spark, PAGES_SCHEMA, [(1, "u", "true")]))
    )
    assert (
        "Bucketed: true" in get_executed_plan(store.records())
        and get_executed_plan(store.records()).count("Exchange hash") == 1
    )
    (part_file,) = (
        path
        for path in out_dir.glob("payloads/*/*.parquet")
        if len(pq.read_table(path))
    )
    # Deliberately corrupt the payload in a way that the file system's own checksum cannot detect.
    pq.write_table(
        pq.ParquetFile(part_file).read().set_column(1, "payload", pa.array([b"fake"])),
        corrupted := io.BytesIO(),
    )
    Folder(spark, part_file.parent).write(part_file.name, corrupted.getvalue())
    with pytest.raises(PySparkException, match="missing or damaged"):
        store.records().collect()


def test_add_recovers_from_failure_after_payload_write(spark, out_dir, monkeypatch):
    store = ContentArchive(spark, out_dir, buckets=3)
    records = warc.build_response_records(table(spark, PAGES_SCHEMA, [(1, "u", "a")]))
    monkeypatch.setattr(store.heads, "append", lambda rows: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        store.add(records)
    (resumed := ContentArchive(spark, out_dir)).add(records)
    assert_same_rows(resumed.records(), records)
    assert (resumed.payloads.buckets, resumed.payloads.read().count()) == (3, 1)
