"""Tests for WARC archives: round trips, file format compatibility, and range reads."""

import base64
import gzip
import hashlib
import io
from pathlib import Path

import numpy as np
import pytest
from pyspark.errors import PythonException
from pyspark.sql.functions import col

from tests.llm.support import sort_rows, generate_text, table, add_conflicting_columns
from tests.support import collect_sorted_rows
from voltledger.llm import queries
from voltledger.llm.warc import WebArchive, coalesce_ranges

# Synthetic pages. One payload resembles a WARC record, and one URL attempts header injection.
NESTED_WARC_PAYLOAD = "é\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n"
PAGES = [
    (5, "https://example.com/five", "same"),
    (3, "https://example.com/ü: three", "same"),
    (None, "https://example.com/none", "same"),
    (4, None, None),
    (6, "https://example.com/\r\nWARC-Type: revisit", ""),
    (7, "https://example.com/seven", NESTED_WARC_PAYLOAD),
    (7, "https://example.com/seven", NESTED_WARC_PAYLOAD),
    (8, "", generate_text(1, 100_000)),
]


def write_archive(spark, base_dir: Path, rows, **options) -> WebArchive:
    archive = WebArchive(spark, str(base_dir / "archive"))
    pages_df = add_conflicting_columns(
        table(spark, rows, "page_id long, url string, html string")
    )
    archive.write(pages_df, **options)
    return archive


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def parse_warc_records(data: bytes) -> list[tuple[dict, bytes]]:
    stream = io.BytesIO(gzip.decompress(data))
    records = []
    while version := stream.readline():
        lines = iter(stream.readline, b"\r\n")
        header = dict(
            line.decode().removesuffix("\r\n").split(": ", 1) for line in lines
        )
        records.append((header, stream.read(int(header["Content-Length"]))))
        assert (version, stream.read(4)) == (b"WARC/1.1\r\n", b"\r\n\r\n")
    return records


def test_edge_case_pages_round_trip_with_full_payloads(spark, tmp_path, either_size):
    assert collect_sorted_rows(write_archive(spark, tmp_path, PAGES).read()) == [
        (None, "https://example.com/none", "revisit", 3, b"same"),
        (3, "https://example.com/ü: three", "response", None, b"same"),
        (4, "about:blank", "response", None, b""),
        (5, "https://example.com/five", "revisit", 3, b"same"),
        (6, "https://example.com/%0D%0AWARC-Type: revisit", "revisit", 4, b""),
        *[
            (
                7,
                "https://example.com/seven",
                "response",
                None,
                NESTED_WARC_PAYLOAD.encode(),
            )
        ]
        * 2,
        (8, "", "response", None, PAGES[-1][2].encode()),
    ]


def test_files_are_valid_warc_and_index_offsets_match_records(
    spark, tmp_path, as_if_large
):
    extra_pages = [
        (10 + n, f"https://example.com/{n}", generate_text(n % 20)) for n in range(60)
    ]
    index = (
        write_archive(spark, tmp_path, PAGES + extra_pages, file_bytes=500)
        .index()
        .collect()
    )
    files = {
        file.name: file.read_bytes() for file in tmp_path.glob("archive/*.warc.gz")
    }
    records = [record for data in files.values() for record in parse_warc_records(data)]
    blocks = {header["WARC-Record-ID"]: block for header, block in records}
    assert len(records) == len(index) == len(PAGES + extra_pages) and len(files) > 3
    for entry in index:
        gzip_member = files[entry.file_name][entry.offset : entry.offset + entry.length]
        [(header, block)] = parse_warc_records(gzip_member)
        payload = blocks[header.get("WARC-Refers-To", entry.record_id)].split(
            b"\r\n\r\n", 1
        )[1]
        assert (
            header["WARC-Payload-Digest"]
            == f"sha1:{digest(payload)}"
            == f"sha1:{entry.digest}"
        )
        assert header["WARC-Target-URI"] == entry.url
        assert entry.record_type == "response" or block.split(b"\r\n\r\n", 1)[1] == b""


def test_read_decompresses_only_selected_records_and_referenced_responses(
    spark, tmp_path
):
    archive = write_archive(spark, tmp_path, PAGES)
    for entry in archive.index().filter("page_id NOT IN (3, 5)").collect():
        with open(tmp_path / "archive" / entry.file_name, "r+b") as file:
            file.seek(entry.offset)
            file.write(b"?" * entry.length)
    assert collect_sorted_rows(
        archive.read(col("url").endswith("five")), "payload"
    ) == [(b"same",)]
    with pytest.raises(PythonException, match="gzip"):
        archive.read(col("page_id") == 8).collect()


def test_nearby_byte_ranges_are_coalesced():
    files = np.array([*"aaaaab"])
    offsets = np.array([0, 10, 10, 25, 41, 51])
    slices = coalesce_ranges(files, offsets, np.full(6, 10), max_gap=5)
    assert slices == [slice(0, 4), slice(4, 5), slice(5, 6)]


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(spark, tmp_path):
    index_df = write_archive(spark, tmp_path, PAGES, min_revisit_bytes=4).index()
    assert collect_sorted_rows(
        index_df.filter("record_type = 'revisit'"), "page_id"
    ) == [(None,), (5,)]


def test_empty_input_produces_empty_archive(spark, tmp_path):
    assert write_archive(spark, tmp_path, []).read().isEmpty()


def test_archived_pages_query_returns_metadata_for_every_page(
    spark, sample_dir, sample
):
    expected, first_id_by_html = [], {}
    for page_id, html in sorted(sample("pages", "page_id", "html")):
        first_id = first_id_by_html.setdefault(html, page_id)
        type_and_ref = (
            ("response", None) if first_id == page_id else ("revisit", first_id)
        )
        expected.append(
            (page_id, len(html.encode()), digest(html.encode()), *type_and_ref)
        )
    assert collect_sorted_rows(queries.archived_pages(spark, sample_dir)) == sort_rows(
        expected
    )
