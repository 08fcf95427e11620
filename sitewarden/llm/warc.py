"""Write web pages to WARC archives, and read archives of any size in parallel.

Tasks open files through `pyarrow.fs`, which supports shared filesystems, HDFS, S3 and GCS.
"""

from __future__ import annotations

import io
import re
from collections.abc import Iterator
from datetime import date
from itertools import chain
from string import punctuation
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs as arrow_fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from sitewarden.llm.batches import iter_record_batches
from sitewarden.llm.expressions import bind, empty_if_null
from sitewarden.llm.warc_records import (
    BLANK_LINE,
    WarcRecord,
    compress_record,
    iter_records_in_range,
)
from sitewarden.operators.salting import salted_join
from sitewarden.session import shuffle_partitions
from sitewarden.sources.filesystem import list_names, qualified_path
from sitewarden.sources.workspace import materialize

RANGE_BYTES = 32 * 2**20

_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_BUFFER_BYTES = 2**20
_RECORD_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "headers": pa.map_(pa.string(), pa.string()),
        "http_headers": pa.string(),
        "payload": pa.binary(),
    }
)


def read_archives(
    spark: SparkSession,
    path: str,
    range_bytes: int = RANGE_BYTES,
    *,
    salvage: bool = False,
) -> DataFrame:
    """Read each record of the `.warc.gz` files at `path` exactly once, for any `range_bytes`.

    Files are split into byte ranges and need no index. Each task scans its range for the gzip magic
    bytes, validates each candidate by decoding it, and reads the records that start in the range.

    Each row has the record's `path`, `offset`, compressed `length`, `headers` keyed by lowercase
    name, `http_headers` if it contains an HTTP message, and raw `payload`. Empty files and
    directories produce no rows. Corrupt records fail the read unless `salvage` is set.
    """
    listing = (
        spark.read.format("binaryFile").option("pathGlobFilter", "*.warc.gz").load(path)
    )
    starts = F.sequence(F.lit(0), F.col("length") - 1, F.lit(range_bytes))
    ranges = listing.where("length > 0").select(
        "path", "length", F.explode(starts).alias("start")
    )

    def read_range(path: str, length: int, start: int) -> Iterator[dict]:
        filesystem, location = _resolve_filesystem(path)
        end = min(start + range_bytes, length)
        with io.BufferedReader(
            filesystem.open_input_file(location), _BUFFER_BYTES
        ) as file:
            try:
                for record in iter_records_in_range(file, length, start, end, salvage):
                    yield _record_to_row(path, record)
            except ValueError as error:
                raise ValueError(f"{path}: {error}") from None

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for split in batch.to_pylist()
            for row in read_range(**split)
        )
        return iter_record_batches(rows, _RECORD_SCHEMA, bulk="payload")

    partitioned_ranges = ranges.repartition(shuffle_partitions(spark), "path", "start")
    return partitioned_ranges.mapInArrow(
        read_partition, from_arrow_schema(_RECORD_SCHEMA)
    )


def write_archives(
    pages: DataFrame, folder: str, capture_date: date, *, min_revisit_bytes: int = 0
) -> DataFrame:
    """Write a record for each row of `page_id`, `url` and `html`, and return the file manifest.

    Identical payloads of at least `min_revisit_bytes` are deduplicated: the lowest id is written as
    a `response`, and the rest as `revisit` records that refer to it and hold only HTTP headers. A
    null `html` becomes an empty payload, and a null `url` becomes `about:blank`. Duplicate rows
    produce identical records, and a row with a null id is a response. Other columns are ignored.

    `folder` must be new or empty. Each task renames its file into place once complete, and a retry
    writes the same records under the same name. The manifest is also saved there as `_manifest`.
    """
    spark = pages.sparkSession
    if list_names(spark, folder):
        raise FileExistsError(
            f"archives need a folder of their own, but {folder} is not empty"
        )
    folder = qualified_path(spark, folder)
    payload = empty_if_null("html").cast("binary")
    captures = pages.select(
        "page_id",
        "url",
        payload.alias("payload"),
        F.unhex(F.sha2(payload, 256)).alias("content"),
    )
    revisits = _find_revisits(captures.where(F.length("payload") >= min_revisit_bytes))
    records = captures.join(revisits, ["page_id", "content"], "left").select(
        "page_id",
        "url",
        "payload",
        "refers_to",
        payload_digest(F.col("payload")).alias("digest"),
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        members = (
            _build_page_record(capture_date, **row)
            for batch in batches
            for row in batch.to_pylist()
        )
        if first := next(members, None):
            yield pa.RecordBatch.from_pylist(
                [_write_file(folder, chain([first], members))]
            )

    manifest = records.mapInArrow(
        write_partition, "path string, records long, bytes long"
    )
    manifest.write.parquet(f"{folder}/_manifest/files")
    return spark.read.schema(manifest.schema).parquet(f"{folder}/_manifest/files")


def build_page_index(records: DataFrame) -> DataFrame:
    """Index each page's metadata and archive location from records written by `write_archives`.

    Size and digest are computed from the payload for responses and read from headers for revisits.
    """
    headers = F.col("headers")
    payload = F.col("payload")
    is_revisit = headers["warc-type"] == "revisit"
    declared_size = F.regexp_extract("http_headers", r"(?im)^content-length: *(\d+)", 1)
    declared_digest = F.substring_index(headers["warc-payload-digest"], ":", -1)
    size = F.when(is_revisit, declared_size.try_cast("long")).otherwise(
        F.length(payload)
    )
    digest = F.when(is_revisit, declared_digest).otherwise(payload_digest(payload))

    def extract_page_id(header: str) -> Column:
        return F.regexp_extract(headers[header], r":(-?\d+)>$", 1).try_cast("long")

    return records.select(
        extract_page_id("warc-record-id").alias("page_id"),
        size.alias("payload_bytes"),
        digest.alias("payload_digest"),
        headers["warc-type"].alias("record_type"),
        extract_page_id("warc-refers-to").alias("refers_to"),
        headers["warc-target-uri"].alias("url"),
        F.substring_index("path", "/", -1).alias("archive"),
        "offset",
        "length",
    )


def payload_digest(payload: Column) -> Column:
    """Return the payload's Base32-encoded SHA-1 digest, as used in web archives."""

    def hex_to_base32hex(hex_digest: Column) -> Column:
        groups = [
            F.conv(F.substring(hex_digest, pos, 10), 16, 32) for pos in (1, 11, 21, 31)
        ]
        return F.concat(*[F.lpad(group, 8, "0") for group in groups])

    return F.translate(
        bind(F.sha1(payload), hex_to_base32hex),
        "0123456789ABCDEFGHIJKLMNOPQRSTUV",
        "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    )


def _find_revisits(captures: DataFrame) -> DataFrame:
    """Find pages that duplicate the content of a lower id. Only ids and digests are shuffled."""
    digests = materialize(captures.select("page_id", "content"))
    id_ranges = digests.groupBy("content").agg(
        F.min("page_id").alias("refers_to"), F.max("page_id").alias("last")
    )
    duplicates = salted_join(
        digests, id_ranges.where("refers_to < last").drop("last"), ["content"]
    )
    return materialize(duplicates.where("page_id > refers_to").distinct())


def _build_page_record(
    capture_date: date,
    page_id: int,
    url: str,
    payload: bytes,
    refers_to: int | None,
    digest: str,
) -> bytes:
    headers = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{capture_date}:{digest}:{page_id}>",
        "WARC-Date": f"{capture_date}T00:00:00Z",
        "WARC-Target-URI": quote(url or "about:blank", safe=punctuation),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
    }
    http_headers = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        b"Content-Length: %d\r\n\r\n" % len(payload)
    )
    if refers_to is None:
        return compress_record(headers, http_headers + payload)
    headers["WARC-Profile"] = _IDENTICAL_PAYLOAD_PROFILE
    headers["WARC-Refers-To"] = f"<urn:page:{capture_date}:{digest}:{refers_to}>"
    return compress_record(headers, http_headers)


def _write_file(folder: str, members: Iterator[bytes]) -> dict:
    task = TaskContext.get()
    filesystem, location = _resolve_filesystem(folder)
    name = f"part-{task.partitionId():05d}.warc.gz"
    temp_path = f"{location}/_attempt-{task.taskAttemptId()}"
    manifest_entry = {"path": f"{folder}/{name}", "records": 0, "bytes": 0}
    with filesystem.open_output_stream(temp_path, None, _BUFFER_BYTES) as file:
        for member in members:
            manifest_entry["records"] += 1
            manifest_entry["bytes"] += file.write(member)
    filesystem.move(temp_path, f"{location}/{name}")
    return manifest_entry


def _record_to_row(path: str, record: WarcRecord) -> dict:
    http_headers, payload = None, record.block
    if record.headers.get("content-type", "").startswith("application/http"):
        raw_headers, _, payload = record.block.partition(BLANK_LINE)
        http_headers = raw_headers.decode("latin-1")
    return {
        "path": path,
        "offset": record.offset,
        "length": record.end - record.offset,
        "headers": record.headers,
        "http_headers": http_headers,
        "payload": payload,
    }


def _resolve_filesystem(path: str) -> tuple[arrow_fs.FileSystem, str]:
    """Resolve a Hadoop path, which is not percent-encoded, to a PyArrow filesystem and path."""
    scheme, authority, location = re.fullmatch(
        r"([\w+.-]+):(?://([^/]*))?(.*)", path
    ).groups("")
    scheme = "s3" if scheme == "s3a" else scheme
    return arrow_fs.FileSystem.from_uri(f"{scheme}://{authority}{quote(location)}")
