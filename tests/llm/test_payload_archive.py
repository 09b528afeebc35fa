"""All pages and records in this file are synthetic test data."""

import gzip
import re
from unittest.mock import patch

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from roomtide.llm import membership, payload_archive, warc
from roomtide.llm.payload_archive import PayloadArchive
from roomtide.session import create_small_dataframe
from tests.llm.corpus import table
from tests.support import collect_sorted_rows

LONG_HTML = "<p>é</p>" * 200
PAGES = [
    (1, "http://a.example/1", LONG_HTML),
    (3, "http://a.example/3", LONG_HTML),
    (3, "http://a.example/3", LONG_HTML),
    (None, None, LONG_HTML),
    (4, "http://a.example/4", "small"),
    (5, "http://a.example/5", "small"),
    (6, "", None),
    (7, "http://a.example/7", "x" * 3_000_000),
]


def record(warc_type: bytes, content_type: bytes, block: bytes) -> bytes:
    return (
        b"WARC/1.0\r\nWARC-Type: %b\r\ncontent-type:%b\r\nContent-Length: %d\r\n\r\n%b\r\n\r\n"
        % (
            warc_type,
            content_type,
            len(block),
            block,
        )
    )


RECORDS = [
    record(b"warcinfo", b"application/warc-fields", b"software: none\r\n"),
    record(b"request", b"application/http", b"GET / HTTP/1.1\r\n\r\n"),
    record(
        b"response",
        b"application/http",
        b"HTTP/1.1 200 OK\r\nX: \xff\r\n\r\n" + bytes(range(256)),
    ),
    record(b"resource", b"image/png", bytes(range(256))),
    record(b"response", b"application/http", b"no head at all"),
    record(b"resource", b"text/plain", record(b"resource", b"text/plain", b"nested")),
    record(b"metadata", b"text/plain", b""),
]


def collect_records(df):
    return sorted(bytes(row.record) for row in df.collect())


@pytest.mark.parametrize("bits_per_key", [1, 4])
def test_deduplicates_payloads_and_resolves_revisits(spark, tmp_path, bits_per_key):
    archive = PayloadArchive(spark, tmp_path / "archive")
    with patch.object(membership, "BITS_PER_KEY", bits_per_key):
        archive.write_pages(table(spark, "pages", PAGES))
    assert sorted(
        map(len, pq.read_table(f"{archive.path}/payloads")["payload"].to_pylist())
    ) == [5, 1_800, 3_000_000]
    assert collect_sorted_rows(
        warc.describe_records(archive.records()).drop("payload_digest")
    ) == [
        (1, 1_800, "revisit", 3),
        (3, 1_800, "response", None),
        (3, 1_800, "response", None),
        (4, 5, "response", None),
        (5, 5, "response", None),
        (6, 0, "response", None),
        (7, 3_000_000, "response", None),
        (None, 1_800, "revisit", 3),
    ]


def test_deduplicates_payloads_when_membership_filter_is_saturated(spark, tmp_path):
    pages = [(page_id, None, f"page {page_id % 700}") for page_id in range(1_200)]
    archive = PayloadArchive(spark, tmp_path / "archive")
    with patch.object(membership, "MAX_FILTER_WORDS", 1):
        archive.write_pages(table(spark, "pages", pages))
    stored_payloads = pq.read_table(f"{archive.path}/payloads")["payload"].to_pylist()
    assert sorted(stored_payloads) == sorted({html.encode() for *_, html in pages})


def test_reconstructed_records_produce_valid_warc_files(spark, tmp_path):
    archive = PayloadArchive(spark, tmp_path / "archive")
    archive.write_pages(table(spark, "pages", PAGES))
    warc.write_warc_files(
        archive.records(), str(tmp_path / "files"), records_per_file=3
    )
    content = b"".join(
        gzip.decompress(file.read_bytes())
        for file in (tmp_path / "files").glob("part-*")
    )
    for _ in PAGES:
        header, rest = content.split(b"\r\n\r\n", 1)
        length = int(re.search(rb"Content-Length: (\d+)", header)[1])
        assert (
            header.startswith(b"WARC/1.1\r\n")
            and rest[length : length + 4] == b"\r\n\r\n"
        )
        content = rest[length + 4 :]
    assert not content
    with pytest.raises(Exception, match="already exists"):
        archive.write_pages(table(spark, "pages", []))


def test_external_records_round_trip_byte_for_byte(spark, tmp_path):
    (tmp_path / "plain.warc").write_bytes(b"".join(RECORDS))
    (tmp_path / "members.warc.gz").write_bytes(b"".join(map(gzip.compress, RECORDS)))
    archive = PayloadArchive(spark, tmp_path / "archive")
    archive.write_records(warc.read_warc_files(spark, f"{tmp_path}/*.warc*"))
    assert pq.read_table(f"{archive.path}/payloads").num_rows == 3
    warc.write_warc_files(archive.records(), str(tmp_path / "files"))
    assert collect_records(
        warc.read_warc_files(spark, str(tmp_path / "files"))
    ) == sorted(RECORDS * 2)


def test_detects_corrupted_payload(spark, tmp_path):
    archive = PayloadArchive(spark, tmp_path / "archive")
    archive.write_records(
        create_small_dataframe(spark, [(RECORDS[3],), (None,)], "record binary")
    )
    # Copy the archive and deliberately corrupt its only payload.
    for name in payload_archive.TABLE_SCHEMAS:
        original = pq.read_table(f"{archive.path}/{name}")
        (tmp_path / "copy" / name).mkdir(parents=True)
        copied = (
            original.set_column(1, "payload", pa.array([b"changed"]))
            if name == "payloads"
            else original
        )
        pq.write_table(copied, tmp_path / "copy" / name / "part-0.parquet")
    with pytest.raises(Exception, match="lacks an intact payload"):
        PayloadArchive(spark, tmp_path / "copy").records().collect()


def test_truncated_warc_file_raises(spark, tmp_path):
    (tmp_path / "cut.warc").write_bytes(RECORDS[2][:-20])
    with pytest.raises(Exception, match="damaged or incomplete"):
        warc.read_warc_files(spark, str(tmp_path)).collect()


def test_empty_input_produces_empty_archive(spark, tmp_path):
    archive = PayloadArchive(spark, tmp_path / "archive")
    archive.write_pages(table(spark, "pages", []))
    assert warc.describe_records(archive.records()).isEmpty()
