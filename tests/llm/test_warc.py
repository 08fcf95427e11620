"""The pages and archives in these tests, including the corrupt ones, are synthetic."""

import base64
import gzip
import hashlib
import io
import random
from datetime import date
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.errors import PythonException

from sitewarden.llm import queries, warc
from sitewarden.llm.warc_records import (
    GZIP_MAGIC,
    compress_record,
    iter_records_in_range,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, make_df, stored
from tests.support import sort_rows, collect_sorted_rows

INDEX_COLUMNS = [
    "page_id",
    "payload_bytes",
    "payload_digest",
    "record_type",
    "refers_to",
]


def expected_index(pages):
    payloads = [(page_id, (html or "").encode()) for page_id, html in pages]
    for page_id, payload in payloads:
        matching_ids = [
            other_id
            for other_id, other_payload in payloads
            if other_payload == payload and other_id is not None
        ]
        refers_to = (
            min(matching_ids)
            if page_id is not None and min(matching_ids) < page_id
            else None
        )
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        yield page_id, len(payload), digest, (
            "response" if refers_to is None else "revisit"
        ), refers_to


def write_test_archives(spark, folder, pages, url="http://example.org/", **options):
    pages_df = make_df(
        spark,
        page_id=pa.array([page[0] for page in pages], pa.int64()),
        url=pa.array([url] * len(pages), pa.string()),
        html=pa.array([page[1] for page in pages], pa.string()),
    )
    return warc.write_archives(pages_df, folder, date(2026, 1, 2), **options)


def read_blocks_by_range(content, range_bytes, salvage=False):
    return [
        record.block
        for start in range(0, len(content), range_bytes)
        for record in iter_records_in_range(
            io.BytesIO(content),
            len(content),
            start,
            min(start + range_bytes, len(content)),
            salvage,
        )
    ]


@pytest.fixture(scope="module")
def deceptive():
    """Return an archive and its payloads, which contain gzip magic bytes and nested archives."""
    random_bytes = random.Random(0).randbytes
    nested_archive = b"".join(
        compress_record({"WARC-Type": "inner"}, random_bytes(900)) for _ in range(150)
    )
    blocks = [
        b"",
        GZIP_MAGIC + random_bytes(3000) + GZIP_MAGIC,
        nested_archive,
        b"plain",
        nested_archive[:5000],
        random_bytes(99),
    ]
    members = [
        gzip.decompress(compress_record({"WARC-Type": "resource"}, block))
        for block in blocks
    ]
    return b"".join(gzip.compress(member, 0) for member in members), blocks


@pytest.mark.parametrize("size", [1, 2, 7, 1000, 8192, 70_000, 10**9])
def test_each_record_is_read_exactly_once_for_any_range_size(deceptive, size):
    content, blocks = deceptive
    assert content.count(GZIP_MAGIC) > 150
    assert read_blocks_by_range(content, size) == blocks


@pytest.mark.parametrize("size", [50, 333, 10**9])
def test_corrupt_records_raise_or_are_skipped_for_any_range_size(size):
    blocks = [f"record {i}".encode() for i in range(9)]
    members = [compress_record({}, block) for block in blocks]
    members[4] = members[4][:-9] + b"\xff" + members[4][-8:]
    with pytest.raises(ValueError, match="WARC record"):
        read_blocks_by_range(b"".join(members), size)
    assert (
        read_blocks_by_range(b"".join(members)[:-1], size, salvage=True)
        == blocks[:4] + blocks[5:-1]
    )


def test_read_archives_splits_one_file_across_tasks(spark, deceptive, tmp_path):
    folder = tmp_path / "with space%20"
    folder.mkdir()
    (folder / "crawl.warc.gz").write_bytes(deceptive[0])
    (folder / "empty.warc.gz").touch()
    records_df = warc.read_archives(spark, str(folder), range_bytes=4000)
    assert [
        payload for _, payload in collect_sorted_rows(records_df, "offset", "payload")
    ] == deceptive[1]

    (folder / "cut.warc.gz").write_bytes(deceptive[0][:-1])
    with pytest.raises(PythonException, match="cut.warc.gz"):
        warc.read_archives(spark, str(folder)).count()


def test_edge_case_and_duplicate_pages_round_trip(spark, out, many_partitions):
    pages = [
        *enumerate(EDGE_CASE_TEXTS),
        (-3, "one"),
        (50, "one"),
        (50, "one"),
        (50, "x"),
        (None, "one"),
    ]
    manifest_df = write_test_archives(
        spark, out, pages, url="http://example.org/ü\r\nWARC-Type: forged"
    )
    assert sum(
        record_count for record_count, in collect_sorted_rows(manifest_df, "records")
    ) == len(pages)
    records_df = warc.read_archives(spark, out, range_bytes=500)
    assert collect_sorted_rows(
        warc.build_page_index(records_df), *INDEX_COLUMNS
    ) == sort_rows(expected_index(pages))
    assert (
        collect_sorted_rows(
            records_df.where("headers['warc-type'] = 'revisit'"), "payload"
        )
        == [(b"",)] * 4
    )
    for file in Path(out).glob("*.warc.gz"):
        assert gzip.decompress(file.read_bytes()).startswith(
            b"WARC/1.1\r\nWARC-Type: re"
        )


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(spark, out):
    write_test_archives(
        spark,
        out,
        [(1, "a"), (2, "a"), (3, "ab"), (4, "ab")],
        None,
        min_revisit_bytes=2,
    )
    index_df = warc.build_page_index(warc.read_archives(spark, out))
    assert collect_sorted_rows(index_df, "page_id", "refers_to") == [
        (1, None),
        (2, None),
        (3, None),
        (4, 3),
    ]
    with pytest.raises(FileExistsError):
        write_test_archives(spark, out, [])


def test_empty_input_produces_no_records(spark, out):
    assert write_test_archives(spark, out, []).isEmpty()
    assert warc.read_archives(spark, out).isEmpty()


def test_sample_pages_round_trip(spark, sample):
    expected = sort_rows(expected_index(stored(sample, "pages", "page_id", "html")))
    assert (
        collect_sorted_rows(queries.archive_pages(spark, sample), *INDEX_COLUMNS)
        == expected
    )
