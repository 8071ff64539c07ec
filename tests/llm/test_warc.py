"""Test WARC round trips and file format compatibility with external readers."""

from __future__ import annotations

import struct
from collections import Counter
from datetime import UTC, datetime

import pytest
import zstandard
from pyspark.errors import PythonException

from siltworks.llm.queries import archived_pages
from siltworks.llm.queries_sql import ARCHIVED_PAGES_SQL
from siltworks.llm.warc import (
    ArchiveFormat,
    read_archives,
    read_archived_pages,
    write_archives,
)
from tests.comparing import assert_matches_sql, row_multiset
from tests.llm.texts import documents, make_prose, with_conflicting_columns

PAGE_SCHEMA = "page_id bigint, url string, html string"


def make_pages(spark, count: int = 40):
    rows = [
        (
            n,
            f"http://example.org/{n}",
            f"<html><body><p>{make_prose(80, n)}</p></body></html>",
        )
        for n in range(count)
    ]
    return documents(spark, rows, PAGE_SCHEMA)


def test_sample_pages_match_reference_sql(spark, sample_dir):
    assert_matches_sql(
        archived_pages(spark, sample_dir), ARCHIVED_PAGES_SQL, sample_dir
    )


def test_records_decompress_independently_with_first_frame_dictionary(spark, tmp_path):
    index = write_archives(
        make_pages(spark), tmp_path, captured_at=datetime(2024, 2, 26, tzinfo=UTC)
    ).collect()
    assert sorted(row.page_id for row in index) == list(range(40))
    for page_id, file, offset, length in index:
        archive_bytes = (tmp_path / file).read_bytes()
        magic, size = struct.unpack_from("<II", archive_bytes)
        dictionary = zstandard.ZstdCompressionDict(
            zstandard.decompress(archive_bytes[8 : 8 + size])
        )
        frame = archive_bytes[offset : offset + length]
        assert (
            magic == 0x184D2A5D
            and zstandard.get_frame_parameters(frame).dict_id
            == dictionary.dict_id()
            != 0
        )
        record = zstandard.ZstdDecompressor(dictionary).decompress(frame)
        header, _, block = record.partition(b"\r\n\r\n")
        assert (
            header.startswith(b"WARC/1.1\r\n")
            and b"WARC-Date: 2024-02-26T00:00:00Z" in header
        )
        assert (
            header.endswith(b"Content-Length: %d" % (len(block) - 4))
            and make_prose(80, page_id).encode() in block
        )
        assert length < 0.7 * len(zstandard.compress(record, 6))


def test_edge_case_rows_round_trip(spark, tmp_path):
    adversarial_html = "é😀\0\r\n\r\nWARC/1.1\r\n"
    long_html = make_prose(400_000, 1)
    rows = [
        (5, None, None),
        (3, "", ""),
        (7, "http://é.org/a b\r\nWARC-Type: x", adversarial_html),
        (8, "u", long_html),
    ]
    rows += [
        (9, "v", "twice"),
        (9, "v", "twice"),
        (None, "w", "twice"),
        (None, "x", "alone"),
    ]
    archive_dir = tmp_path / "with [odd] name 100%"
    write_archives(
        with_conflicting_columns(documents(spark, rows, PAGE_SCHEMA)), archive_dir
    )
    assert row_multiset(
        read_archives(spark, archive_dir).drop("payload_digest")
    ) == Counter(
        [
            (3, "about:blank", "response", None, 0, b""),
            (5, "about:blank", "revisit", 3, 0, None),
            (
                7,
                "http://é.org/a%20b%0D%0AWARC-Type:%20x",
                "response",
                None,
                len(adversarial_html.encode()),
                adversarial_html.encode(),
            ),
            (8, "u", "response", None, len(long_html), long_html.encode()),
            *2 * [(9, "v", "response", None, 5, b"twice")],
            (None, "w", "revisit", 9, 5, None),
            (None, "x", "response", None, 5, b"alone"),
        ]
    )


def test_deduplicates_frequent_payloads_unless_below_size_threshold(
    spark, tmp_path, as_if_large
):
    pages_df = documents(
        spark,
        [(n, "u", ("tiny", "long enough")[n % 2]) for n in range(200)],
        PAGE_SCHEMA,
    )
    write_archives(pages_df, tmp_path, ArchiveFormat(revisit_from_bytes=5))
    records_df = read_archives(spark, tmp_path).select(
        "payload_bytes", "record_type", "refers_to"
    )
    assert row_multiset(records_df) == {
        (4, "response", None): 100,
        (11, "response", None): 1,
        (11, "revisit", 1): 99,
    }


def test_empty_input_writes_no_records(spark, tmp_path):
    assert write_archives(make_pages(spark, 0), tmp_path / "new").collect() == []
    assert read_archives(spark, tmp_path / "new").collect() == []


def test_rejects_overwrites_and_truncated_archives(spark, tmp_path):
    archive_path = (
        tmp_path / write_archives(make_pages(spark, 4), tmp_path).first().file
    )
    with pytest.raises(FileExistsError):
        write_archives(make_pages(spark), tmp_path)
    # Truncate the file to simulate corruption.
    archive_path.write_bytes(archive_path.read_bytes()[:-12])
    with pytest.raises(PythonException, match="damaged"):
        read_archives(spark, tmp_path).collect()


def test_revisit_records_resolve_to_original_payload(spark, tmp_path, as_if_large):
    bodies = ["<p>the same é</p>"] * 30 + ["<p>alone</p>", "", None]
    rows = [(i, f"http://example.org/{i}", html) for i, html in enumerate(bodies)]
    rows += [rows[0], (None, "http://example.org/none", bodies[0])]
    write_archives(
        documents(spark, rows, "page_id bigint, url string, html string"),
        str(tmp_path / "archives"),
    )
    expected = Counter((page_id, url, html or "") for page_id, url, html in rows)
    assert (
        row_multiset(read_archived_pages(spark, str(tmp_path / "archives"))) == expected
    )
    assert read_archived_pages(spark, str(tmp_path / "absent")).collect() == []
