"""Tests for WARC reading and writing. The pages and records are synthetic, and some are deliberately corrupted."""

from __future__ import annotations

import gzip
import hashlib
import io
import random

import pytest

from tests.llm.support import create_df, with_clashing_columns
from tests.support import assert_matches_sql, rows
from wardmill.llm.equivalent_sql import ARCHIVED_PAGES
from wardmill.llm.jobs import run_page_archiving
from wardmill.llm.warc import page_inventory, read_archives, write_archives
from wardmill.llm.warc_records import encode_record, read_records

PAGES_SCHEMA = "page_id long, url string, html string"
VALID_RECORD = encode_record({"WARC-Type": "resource"}, b"sound")


def make_gzip_member(headers, block=b"abc", terminator=b"\r\n\r\n"):
    return gzip.compress(b"WARC/1.0\r\n" + headers + b"\r\n\r\n" + block + terminator)


@pytest.mark.parametrize("chunk_bytes", [1, 7, 1 << 16])
def test_records_are_framed_by_content_length_regardless_of_payload(chunk_bytes):
    blocks = [b"", b"\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n", VALID_RECORD]
    blocks += [random.Random(1).randbytes(20_000), b"a" * 10**6]
    members = [encode_record({"WARC-Type": "resource"}, block) for block in blocks]
    records = list(read_records(io.BytesIO(b"".join(members)), chunk_bytes))
    assert [(record.payload, record.problem) for record in records] == [
        (block, None) for block in blocks
    ]
    assert [record.offset for record in records] == [
        len(b"".join(members[:n])) for n in range(len(members))
    ]


def test_reader_consumes_input_lazily():
    stream = io.BytesIO(VALID_RECORD * 1000)
    next(read_records(stream, chunk_bytes=64))
    assert stream.tell() < len(VALID_RECORD) + 64


def test_reads_folded_headers_and_hex_digests_from_other_writers():
    digest = hashlib.sha256(b"abc").hexdigest().encode()
    archive = make_gzip_member(
        b"content-length:3\r\nX-Note: one\r\n\ttwo\r\nWARC-Block-Digest: sha-256:"
        + digest
    )
    (record,) = read_records(io.BytesIO(archive))
    assert (record.headers["x-note"], record.payload, record.problem) == (
        "one two",
        b"abc",
        None,
    )


@pytest.mark.parametrize(
    ("problem", "damaged"),
    [
        (
            "wrong block digest",
            make_gzip_member(b"Content-Length: 3\r\nWARC-Block-Digest: sha1:AAAA"),
        ),
        (
            "wrong payload digest",
            make_gzip_member(b"Content-Length: 3\r\nWARC-Payload-Digest: sha1:AAAA"),
        ),
        ("does not end where", make_gzip_member(b"Content-Length: 2")),
        ("does not end where", make_gzip_member(b"Content-Length: 999999999999999")),
        ("no content length", make_gzip_member(b"Content-Length: -3")),
        ("broken header", make_gzip_member(b"Content-Length 3")),
        ("not a WARC record", gzip.compress(b"hello")),
        ("broken gzip member", VALID_RECORD[:-5] + b"\xff" + VALID_RECORD[-4:]),
        ("broken gzip member", VALID_RECORD[:40]),
        ("broken gzip member", b"junk \x1f\x8b\x08 more junk"),
    ],
    ids=range(10),
)
def test_reader_reports_corrupt_records_and_continues(problem, damaged):
    records = list(
        read_records(
            io.BytesIO(VALID_RECORD + damaged + VALID_RECORD + damaged), chunk_bytes=16
        )
    )
    assert [problem in (record.problem or "") for record in records] == [
        False,
        True,
        False,
        True,
    ]
    assert [record.payload for record in records[::2]] == [b"sound", b"sound"]


def test_edge_case_pages_round_trip_and_large_payloads_are_deduplicated(
    spark, any_plan, tmp_path
):
    large = "é" * 500
    small = "x" * 999
    huge = "<p>\r\n\r\n🙂" * 300_000
    pages = [
        *[(page_id, "http://a.example/", large) for page_id in range(100, 140)],
        *[
            (1, None, None),
            (2, "http://b.example/\r\nWARC-Type: x", ""),
            (3, "", small),
            (4, "u", small),
        ],
        *[(5, "u", huge), (5, "u", huge), (None, "u", large)],
    ]
    archive_dir = str(tmp_path / "a folder")
    files_df = write_archives(
        with_clashing_columns(create_df(spark, pages, PAGES_SCHEMA)),
        archive_dir,
        file_bytes=2000,
    )
    assert (
        sum(count for _, count, _ in rows(files_df)) == len(pages)
        and files_df.count() > 3
    )

    def make_inventory_row(page_id, html):
        payload = (html or "").encode()
        is_revisit = page_id in range(100, 139)
        type_and_reference = ("revisit", 139) if is_revisit else ("response", None)
        return (
            page_id,
            len(payload),
            hashlib.sha1(payload).hexdigest(),
            *type_and_reference,
        )

    records_df = read_archives(spark, archive_dir)
    expected = [make_inventory_row(page_id, html) for page_id, _, html in pages]
    assert sorted(rows(page_inventory(records_df)), key=repr) == sorted(
        expected, key=repr
    )
    payloads = [
        bytes(payload).decode()
        for (payload,) in rows(records_df.filter("record_type = 'response'"), "payload")
    ]
    assert sorted(payloads) == sorted(["", "", small, small, huge, huge, large, large])
    with pytest.raises(FileExistsError):
        write_archives(create_df(spark, pages, PAGES_SCHEMA), archive_dir)


def test_inventory_fails_on_corrupt_archive(spark, tmp_path):
    (tmp_path / "cut.warc.gz").write_bytes(VALID_RECORD[:-3])
    with pytest.raises(Exception, match="broken gzip member"):
        rows(page_inventory(read_archives(spark, str(tmp_path))))


def test_reads_archives_through_hadoop_filesystem(spark, tmp_path):
    (tmp_path / "one.warc.gz").write_bytes(VALID_RECORD)
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.crawl.link./in", tmp_path.as_uri()
    )
    assert rows(
        read_archives(spark, "viewfs://crawl/in"), "payload_bytes", "problem"
    ) == [(5, None)]


def test_empty_input_writes_no_archives(spark, tmp_path):
    assert (
        rows(write_archives(create_df(spark, [], PAGES_SCHEMA), str(tmp_path / "new")))
        == []
    )
    assert rows(page_inventory(read_archives(spark, str(tmp_path / "new")))) == []


def test_archiving_job_matches_equivalent_sql(spark, corpus_dir):
    assert_matches_sql(
        run_page_archiving(spark, corpus_dir), ARCHIVED_PAGES, corpus_dir
    )
