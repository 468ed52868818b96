"""Tests for WARC archives and their index, using synthetic pages and simulated corruption."""

import gzip
import random
import re
import shutil

import pytest
from pyspark.errors import PythonException

from tallyrisk.llm import warc
from tests.llm.support import pages, generate_text
from tests.support import assert_same_rows

SHARED, SHORT = "é" * 50, "x" * 99
PAGES = [
    *(
        (n, f"http://example.org/{n}", generate_text(random.Random(n)))
        for n in range(10, 40)
    ),
    *((n, f"http://example.org/{n}", SHARED) for n in (3, 1, 1, None, *range(50, 80))),
    (4, None, None),
    (5, "http://example.org/é \r\nWARC-Type: revisit", ""),
    (6, "a", SHORT),
    (7, "b", SHORT),
    (8, "c", "\r\n\r\nWARC/1.1\r\n\x00" * 300_000),
]


@pytest.fixture(scope="module")
def archived(spark, tmp_path_factory):
    warc_dir = tmp_path_factory.mktemp("warc")
    return warc_dir, warc.write_archives(
        pages(spark, PAGES), str(warc_dir), archive_bytes=1000
    )


def test_pages_round_trip(archived):
    warc_dir, index_df = archived
    expected = [(page_id, url, html or "") for page_id, url, html in PAGES]
    assert_same_rows(warc.read_pages(index_df, str(warc_dir)), expected)
    subset_df = warc.read_pages(index_df.filter("page_id IN (3, 20)"), str(warc_dir))
    assert_same_rows(subset_df, [page for page in expected if page[0] in (3, 20)])


def test_only_later_duplicates_of_large_payloads_are_revisit_records(archived):
    warc_dir, index_df = archived
    records_df = warc.read_records(index_df, str(warc_dir)).select(
        "page_id", "record_type", "refers_to"
    )
    expected = [
        (
            (page_id, "revisit", 1)
            if html == SHARED and page_id != 1
            else (page_id, "response", None)
        )
        for page_id, _, html in PAGES
    ]
    assert_same_rows(records_df, expected)


def test_archives_can_be_read_sequentially_without_index(archived):
    headers = []
    for file in (archived[0] / "archives").iterdir():
        remaining = gzip.decompress(file.read_bytes())
        while remaining:
            raw_header, _, remaining = remaining.partition(b"\r\n\r\n")
            headers.append(
                dict(re.findall(r"\r\n([\w-]+): ([^\r]*)", raw_header.decode()))
            )
            remaining = remaining[int(headers[-1]["Content-Length"]) :]
            assert raw_header.startswith(b"WARC/1.1\r\n") and remaining.startswith(
                b"\r\n\r\n"
            )
            remaining = remaining[4:]
    response_ids = {
        header["WARC-Record-ID"]
        for header in headers
        if header["WARC-Type"] == "response"
    }
    assert sum(header["WARC-Type"] != "warcinfo" for header in headers) == len(PAGES)
    assert {header.get("WARC-Refers-To") for header in headers} - response_ids == {None}


def test_coalesces_nearby_byte_ranges():
    max_gap = warc.MAX_GAP_BYTES
    max_read = warc.MAX_READ_BYTES
    ranges = [("a", 0, 10), ("a", 10 + max_gap, 10), ("a", 21 + 2 * max_gap, 10)]
    ranges += [("b", 0, max_read), ("b", max_read, 1)]
    entries = [
        dict(zip(("file", "offset", "length"), byte_range)) for byte_range in ranges
    ]
    assert [len(group) for group in warc.coalesce_ranges(entries)] == [2, 1, 1, 1]


def test_corrupt_record_raises_only_when_read(archived, tmp_path):
    warc_dir = shutil.copytree(archived[0], tmp_path / "copy")
    index_df = archived[1]
    entry = index_df.filter("page_id = 20").first()
    with open(warc_dir / "archives" / entry.file, "r+b") as archive:
        archive.seek(entry.offset + 40)
        archive.write(b"damage")
    assert (
        warc.read_records(index_df.filter("page_id > 20"), str(warc_dir)).count() == 49
    )
    with pytest.raises(PythonException, match=f"bad record at {entry.offset}"):
        warc.read_records(index_df, str(warc_dir)).count()
