"""Round-trip tests for WARC archives, using synthetic pages."""

import gzip
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from farehouse.llm.queries import archived_pages
from farehouse.llm.warc import MAX_READ_BYTES, WebArchive, coalesce_ranges
from farehouse.llm.warc_records import (
    build_page_record,
    parse_page_record,
    payload_digest,
)
from farehouse.queries.expected import load_expected_sql
from tests.comparing import assert_matches_sql
from tests.llm.conftest import generate_text

COLUMNS = "page_id long, url string, html string"
WARC_LIKE_PAYLOAD = "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\né"
PAGES = [
    (5, "http://example.org/copy", "<p>same</p>"),
    (2, "http://example.org/first", "<p>same</p>"),
    (2, "http://example.org/first", "<p>same</p>"),
    (None, "http://example.org/no-id", "<p>same</p>"),
    (5, "http://example.org/tie", "<p>other</p>"),
    (6, None, None),
    (7, "", ""),
    (7, "", ""),
    (8, "http://example.org/ü", WARC_LIKE_PAYLOAD),
    (9, "http://example.org/long", generate_text(1, 100_000)),
]


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    archive = WebArchive(spark, tmp_path_factory.mktemp("archive"))
    colliding_cols = dict.fromkeys(["payload", "refers_to", "content"], F.lit("mine"))
    archive.write(
        spark.createDataFrame(PAGES, COLUMNS).withColumns(colliding_cols),
        file_bytes=700,
    )
    return archive


def test_round_trip_preserves_pages_and_payloads(archive):
    pages = archive.pages(archive.index()).collect()
    assert Counter(
        (page.page_id, page.url, page.payload.decode()) for page in pages
    ) == Counter((page_id, url, html or "") for page_id, url, html in PAGES)
    revisits = [
        (page.page_id, page.refers_to)
        for page in pages
        if page.record_type == "revisit"
    ]
    assert sorted(revisits) == [(5, 2), (7, 6), (7, 6)]


def test_resolves_selected_revisit_through_index(archive):
    selected_df = archive.index().filter(F.col("url").endswith("copy"))
    assert [page.payload for page in archive.records(selected_df).collect()] == [None]
    assert [page.payload for page in archive.pages(selected_df).collect()] == [
        b"<p>same</p>"
    ]


def test_files_are_readable_sequentially_without_index(archive):
    headers = []
    for (name,) in archive.index().select("file").distinct().collect():
        with gzip.open(archive.folder / name) as file:
            remaining = file.read()
        assert remaining.startswith(b"WARC/1.1\r\nWARC-Type: warcinfo")
        while remaining:
            header_block, remaining = remaining.split(b"\r\n\r\n", 1)
            headers.append(
                dict(re.findall(r"\r\n([\w-]+): ([^\r]*)", header_block.decode()))
            )
            remaining = remaining[int(headers[-1]["Content-Length"]) :].removeprefix(
                b"\r\n\r\n"
            )
    response_ids = {
        h["WARC-Record-ID"] for h in headers if h["WARC-Type"] == "response"
    }
    assert sum(h["WARC-Type"] != "warcinfo" for h in headers) == len(PAGES)
    assert {
        h["WARC-Refers-To"] for h in headers if h["WARC-Type"] == "revisit"
    } < response_ids


def test_small_payloads_are_not_written_as_revisits(spark, tmp_path):
    archive = WebArchive(spark, tmp_path)
    archive.write(spark.createDataFrame(PAGES[:8], COLUMNS), min_revisit_bytes=1)
    assert archive.index().filter("record_type = 'revisit'").select(
        "page_id"
    ).collect() == [(5,)]


def test_coalesces_nearby_ranges_up_to_max_read_size():
    spans = [(0, 10), (15, 5), (40, MAX_READ_BYTES), (40 + MAX_READ_BYTES, 1)]
    groups = coalesce_ranges(
        ({"offset": pos, "length": size} for pos, size in spans), max_gap=5
    )
    assert list(map(len, groups)) == [2, 1, 1]


def test_prevents_url_header_injection_and_verifies_payload_digest():
    page = {
        "page_id": 1,
        "url": "a b\r\nPage-ID: 2",
        "payload": b"x",
        "refers_to": None,
    }
    parsed = parse_page_record(
        build_page_record(page, payload_digest(b"x"), "2024-01-01T00:00:00Z")
    )
    assert (parsed["page_id"], parsed["url"]) == (1, "a%20b%0D%0APage-ID:%202")
    with pytest.raises(ValueError, match="digest"):
        parse_page_record(
            build_page_record(page, payload_digest(b"y"), "2024-01-01T00:00:00Z")
        )


def test_empty_input_produces_empty_archive(spark, tmp_path):
    archive = WebArchive(spark, tmp_path)
    archive.write(spark.createDataFrame([], COLUMNS))
    assert archive.pages(archive.index()).collect() == []


def test_archived_pages_matches_reference_sql(spark, sample_folder):
    actual_df = archived_pages(spark, sample_folder)
    assert_matches_sql(actual_df, load_expected_sql(archived_pages), sample_folder)
