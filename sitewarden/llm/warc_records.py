"""Serialize, locate and parse WARC 1.1 records, each compressed as a separate gzip member."""

from __future__ import annotations

import gzip
import re
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple

GZIP_MAGIC = b"\x1f\x8b\x08"
BLANK_LINE = b"\r\n\r\n"

# Maximum size of a stored (uncompressed) DEFLATE block.
_STORED_BLOCK_BYTES = 65_535
_MAX_HEADER_BYTES = 2**24
_READ_BYTES = 8192
_FOLDED_LINE_PATTERN = re.compile(r"\r\n[ \t]+")


class WarcRecord(NamedTuple):
    """A parsed record and its byte range in the file. Header names are lowercased."""

    offset: int
    end: int
    headers: dict[str, str]
    block: bytes


def compress_record(headers: Mapping[str, str], block: bytes) -> bytes:
    """Serialize a record as a gzip member, adding `Content-Length` to the headers."""
    fields = {**headers, "Content-Length": len(block)}
    header_text = "\r\n".join(
        ["WARC/1.1", *(f"{name}: {value}" for name, value in fields.items())]
    )
    return gzip.compress(
        header_text.encode() + BLANK_LINE + block + BLANK_LINE, 6, mtime=0
    )


def iter_records_in_range(
    file: BinaryIO, file_size: int, start: int, end: int, salvage: bool = False
) -> Iterator[WarcRecord]:
    """Yield the records that start in the byte range `[start, end)`, reading each in full.

    A payload can itself be an archive, whose records DEFLATE then stores verbatim. Such nested
    records cannot span more than one stored block, so a candidate offset is a record boundary only
    if contiguous valid records follow it for longer than that, or up to the end of the file.

    Corrupt data raises `ValueError`. With `salvage` it is skipped, and a single valid record is
    enough to confirm a boundary.
    """
    lookahead_bytes = 0 if salvage else _STORED_BLOCK_BYTES

    def find_next_boundary(position: int) -> int:
        candidates = _find_gzip_magic_offsets(file, position, end)
        return next(
            (
                offset
                for offset in candidates
                if _has_valid_record_chain(file, file_size, offset, lookahead_bytes)
            ),
            end,
        )

    position = first_offset = find_next_boundary(start) if start else 0
    while position < end:
        record = _read_record_at(file, position)
        if record:
            yield record
        elif not salvage:
            raise ValueError(f"no valid WARC record at byte {position}")
        position = record.end if record else find_next_boundary(position + 1)

    # The next range's reader would mistake corruption near its start for the middle of a record.
    if (
        first_offset < end
        and not salvage
        and not _has_valid_record_chain(file, file_size, position, lookahead_bytes)
    ):
        raise ValueError(f"a WARC record at or after byte {position} is damaged")


def _find_gzip_magic_offsets(file: BinaryIO, start: int, end: int) -> Iterator[int]:
    for offset in range(start, end, _READ_BYTES):
        file.seek(offset)
        window = file.read(min(_READ_BYTES, end - offset) + len(GZIP_MAGIC) - 1)
        yield from (offset + match.start() for match in re.finditer(GZIP_MAGIC, window))


def _has_valid_record_chain(
    file: BinaryIO, file_size: int, start: int, lookahead_bytes: int
) -> bool:
    position = start
    while position < file_size and position <= start + lookahead_bytes:
        record = _read_record_at(file, position)
        if not record:
            return False
        position = record.end
    return True


def _read_record_at(file: BinaryIO, offset: int) -> WarcRecord | None:
    """Read the record at `offset`, returning None early on a bad checksum, header or length."""
    decompressor = zlib.decompressobj(wbits=31)
    content = bytearray()
    headers = None
    block_start, expected_size = 0, _MAX_HEADER_BYTES
    file.seek(offset)
    try:
        while (
            not decompressor.eof
            and len(content) <= expected_size
            and (data := file.read(_READ_BYTES))
        ):
            content += decompressor.decompress(data)
            if not b"WARC/".startswith(content[:5]):
                return None
            if headers is None and BLANK_LINE in content:
                block_start = content.index(BLANK_LINE) + len(BLANK_LINE)
                headers = _parse_headers(content[:block_start])
                expected_size = (
                    block_start + int(headers["content-length"]) + len(BLANK_LINE)
                )
    except (zlib.error, KeyError, ValueError):
        return None
    if not (
        decompressor.eof
        and len(content) == expected_size
        and content.endswith(BLANK_LINE)
    ):
        return None
    block = bytes(content[block_start : -len(BLANK_LINE)])
    return WarcRecord(
        offset, file.tell() - len(decompressor.unused_data), headers, block
    )


def _parse_headers(raw_headers: bytearray) -> dict[str, str]:
    headers: dict[str, str] = {}
    for line in _FOLDED_LINE_PATTERN.sub(
        " ", raw_headers.decode(errors="replace")
    ).split("\r\n")[1:-2]:
        name, value = (part.strip(" \t") for part in line.split(":", 1))
        name = name.lower()
        headers[name] = f"{headers[name]}, {value}" if name in headers else value
    return headers
