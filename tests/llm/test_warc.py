"""Tests for lossless WARC round trips and compatibility with standard gzip readers."""

import base64
import gzip
import hashlib
import re
from collections import Counter
from datetime import datetime, timezone

import pytest
from pyspark.errors import AnalysisException

from spyhop.llm import warc_records
from spyhop.llm.warc import WarcCollection, coalesce_ranges
from spyhop.operators.reshape import create_literal_df
from tests.llm.corpus import prose, with_conflicting_columns

SCHEMA = "page_id long, url string, html string"

# Synthetic pages, including a URL that attempts header injection.
PAGES = [
    (1, "http://a.example/", "<p>same</p>"),
    (9, "http://b.example/", "<p>same</p>"),
    (9, "http://b.example/", "<p>same</p>"),
    (None, "http://c.example/", "<p>same</p>"),
    (2, None, None),
    (3, "", ""),
    (4, "http://d.example/a b\r\nWARC-Type: revisit", "é\r\n\r\nWARC/1.1\r\n\r\n\x00"),
    (-5, "http://é.example/東京", prose(1, 500_000)),
    *[
        (page_id, f"http://e.example/{page_id}", prose(page_id, 80))
        for page_id in range(100, 160)
    ],
]


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return tmp_path_factory.mktemp("warc") / "with blank & 100%"


@pytest.fixture(scope="module")
def collection(spark, folder):
    pages_df = with_conflicting_columns(
        create_literal_df(spark, PAGES, SCHEMA), "payload page content original offset"
    )
    capture_time = datetime(2020, 1, 2, tzinfo=timezone.utc)
    return WarcCollection.write(
        pages_df.coalesce(2), str(folder), 0, capture_time, archive_bytes=8000
    )


def test_pages_round_trip_and_duplicates_refer_to_max_page_id(collection):
    actual = collection.read().collect()
    expected = []
    for page_id, _, html in PAGES:
        payload = (html or "").encode()
        original_id = {1: 9, None: 9, 2: 3}.get(page_id)
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        record_type, stored_payload = (
            ("revisit", None) if original_id else ("response", payload)
        )
        expected.append(
            (page_id, record_type, original_id, len(payload), digest, stored_payload)
        )
    assert Counter((row[0], *row[2:]) for row in actual) == Counter(expected)
    urls = {row.page_id: row.url for row in actual}
    assert (urls[2], urls[3], urls[-5]) == (None, None, "http://é.example/東京")
    assert urls[4] == "http://d.example/a%20b%0D%0AWARC-Type:%20revisit"


def test_index_covers_each_archive_with_contiguous_gzip_members(collection, folder):
    index = collection.index().orderBy("file", "offset").collect()
    archives = {
        path.name: path.read_bytes() for path in (folder / "archives").iterdir()
    }
    assert len(archives) > 2 and {row.file for row in index} == set(archives)
    for name, content in archives.items():
        entries = [row for row in index if row.file == name]
        assert b"WARC-Type: warcinfo" in gzip.decompress(content[: entries[0].offset])
        end_offsets = [row.offset + row.length for row in entries]
        assert end_offsets == [*(row.offset for row in entries[1:]), len(content)]

    def read_header(page_id, name):
        row = next(row for row in index if row.page_id == page_id)
        record = gzip.decompress(
            archives[row.file][row.offset : row.offset + row.length]
        )
        return re.search(rf"\r\n{name}: (.*?)\r\n", record.decode())[1]

    assert (
        read_header(1, "WARC-Refers-To")
        == read_header(9, "WARC-Record-ID")
        != read_header(1, "WARC-Record-ID")
    )
    assert read_header(1, "WARC-Date") == "2020-01-02T00:00:00Z"


def test_reads_only_selected_records_and_resolves_revisit_payloads(collection):
    selected_df = collection.index().filter("page_id IN (2, 103, 140)")
    assert sorted(row.page_id for row in collection.read(selected_df).collect()) == [
        2,
        103,
        140,
    ]
    responses = collection.read(collection.responses_for(selected_df)).collect()
    assert {row.page_id: row.payload for row in responses} == {
        3: b"",
        103: prose(103, 80).encode(),
        140: prose(140, 80).encode(),
    }


def test_small_payloads_skip_deduplication_and_orphan_files_are_ignored(
    spark, tmp_path
):
    (tmp_path / "archives").mkdir()
    (tmp_path / "archives/of-a-lost-task.warc.gz").write_bytes(b"\x1f\x8b cut short")
    pages_df = create_literal_df(spark, PAGES[:6], SCHEMA)
    records = (
        WarcCollection.write(pages_df, str(tmp_path), min_revisit_bytes=1)
        .read()
        .collect()
    )
    assert len(records) == 6
    assert {row.page_id for row in records if row.record_type == "revisit"} == {1, None}


def test_empty_input_writes_empty_collection_that_cannot_be_overwritten(
    spark, tmp_path
):
    empty_df = create_literal_df(spark, [], SCHEMA)
    assert WarcCollection.write(empty_df, str(tmp_path)).read().count() == 0
    with pytest.raises(AnalysisException, match="already exists"):
        WarcCollection.write(empty_df, str(tmp_path))


def test_coalesce_ranges_respects_max_gap_and_max_request():
    ranges = [(0, 10), (10, 10), (25, 5), (36, 4), (40, 27), (67, 100)]
    assert list(coalesce_ranges(ranges, max_gap=5, max_request=30)) == [
        [(0, 10), (10, 10), (25, 5)],
        [(36, 4)],
        [(40, 27)],
        [(67, 100)],
    ]


def test_rejects_corrupt_records():
    # Both records are corrupted on purpose.
    page = warc_records.Page(1, "http://a.example/")
    record = warc_records.build_page_record(
        page, b"text", warc_records.digest(b"other"), "date", None
    )
    with pytest.raises(ValueError, match="stated digest"):
        warc_records.parse_record(record)
    with pytest.raises(ValueError, match="gzip member"):
        warc_records.parse_record(record[:-9])
