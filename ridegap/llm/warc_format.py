"""Serialize and parse WARC 1.1 records in a Zstandard file: a dictionary frame, then one frame per record."""

from __future__ import annotations

import base64
import hashlib
import re
import struct
from collections.abc import Iterator, Mapping
from typing import BinaryIO

import zstandard

# Magic numbers of a Zstandard frame and of the skippable frame that holds an archive's dictionary.
_FRAME_MAGIC = struct.pack("<I", 0xFD2FB528)
_DICTIONARY_MAGIC = struct.pack("<I", 0x184D2A5D)
_REQUIRED_FIELDS = ("warc-record-id", "content-length", "warc-date", "warc-type")
_TYPES_WITH_TARGET_URI = (
    "response",
    "resource",
    "request",
    "revisit",
    "conversion",
    "continuation",
)

_BLANK_LINE = b"\r\n\r\n"
_FIELD_PATTERN = re.compile(r"([\w!#$%&'*+.^`|~-]+):([^\r\n]*)", re.ASCII)
_LINE_FOLD_PATTERN = re.compile(r"\r\n[ \t]+")
_DATE_PATTERN = re.compile(
    r"\d{4}(-\d\d(-\d\d(T\d\d:\d\d(:\d\d(\.\d+)?)?Z)?)?)?", re.ASCII
)
_CONTENT_LENGTH_PATTERN = re.compile(r"\d{1,18}", re.ASCII)


class ArchiveError(ValueError):
    """Raised when a Zstandard frame or WARC record is invalid."""


def build_dictionary_frame(dictionary: bytes) -> bytes:
    return _DICTIONARY_MAGIC + struct.pack("<I", len(dictionary)) + dictionary


def format_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a WARC record, omitting fields set to ``None`` and adding the block's ``Content-Length``."""
    header_lines = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return (
        f"WARC/1.1\r\n{header_lines}Content-Length: {len(block)}".encode()
        + _BLANK_LINE
        + block
        + _BLANK_LINE
    )


def _read_exact(stream: BinaryIO, size: int) -> bytes:
    data = stream.read(size)
    if len(data) < size:
        raise ArchiveError("the archive ends inside a frame")
    return data


def _read_frame(stream: BinaryIO, max_bytes: int) -> bytes:
    """Return the next frame, or empty bytes at EOF. Block headers give its length, so it need not be decodable."""
    magic = stream.read(4)
    if not magic:
        return magic
    frame = bytearray(magic + _read_exact(stream, 4))
    is_skippable = magic[1:] == _DICTIONARY_MAGIC[1:] and magic[0] >> 4 == 5
    if is_skippable:
        size = int.from_bytes(frame[4:], "little")
        if size > max_bytes:
            raise ArchiveError(f"a frame is larger than {max_bytes} bytes")
        return bytes(frame + _read_exact(stream, size))
    if magic != _FRAME_MAGIC:
        raise ArchiveError("no Zstandard frame starts here")
    frame += _read_exact(
        stream, zstandard.frame_header_size(bytes(frame)) + 3 - len(frame)
    )
    while len(frame) <= max_bytes:
        block_header = int.from_bytes(frame[-3:], "little")
        is_last_block = block_header & 1
        is_rle_block = block_header >> 1 & 3 == 1
        frame += _read_exact(stream, 1 if is_rle_block else block_header >> 3)
        if is_last_block:
            has_checksum = frame[4] & 4
            return bytes(frame + _read_exact(stream, 4 if has_checksum else 0))
        frame += _read_exact(stream, 3)
    raise ArchiveError(f"a frame is larger than {max_bytes} bytes")


def _decompress(
    decompressor: zstandard.ZstdDecompressor, frame: bytes, max_bytes: int
) -> bytes:
    try:
        if zstandard.frame_content_size(frame) > max_bytes:
            raise ArchiveError(f"the record is larger than {max_bytes} bytes")
        return decompressor.decompress(frame, max_output_size=max_bytes)
    except zstandard.ZstdError as error:
        raise ArchiveError(f"the frame cannot be decoded: {error}") from error


def _parse_warc_headers(raw_headers: bytes) -> dict[str, str]:
    version, *lines = _LINE_FOLD_PATTERN.sub(
        " ", raw_headers.decode(errors="replace")
    ).split("\r\n")
    if version not in ("WARC/1.0", "WARC/1.1"):
        raise ArchiveError("the record has no WARC version line")
    matches = list(map(_FIELD_PATTERN.fullmatch, lines))
    if not all(matches):
        raise ArchiveError("a header line is malformed")
    fields = {match[1].lower(): match[2].strip(" \t") for match in matches}
    required_fields = _REQUIRED_FIELDS + ("warc-target-uri",) * (
        fields.get("warc-type") in _TYPES_WITH_TARGET_URI
    )
    if missing := [name for name in required_fields if not fields.get(name)]:
        raise ArchiveError(f"the record lacks {', '.join(missing)}")
    for name, pattern in (
        ("warc-date", _DATE_PATTERN),
        ("content-length", _CONTENT_LENGTH_PATTERN),
    ):
        if not pattern.fullmatch(fields[name]):
            raise ArchiveError(f"{name} is malformed")
    return fields


def _check_digest(fields: dict[str, str], field_name: str, data: bytes) -> None:
    algorithm, _, expected = fields.get(field_name, "").lower().partition(":")
    if algorithm in ("md5", "sha1", "sha256", "sha512"):
        digest = hashlib.new(algorithm, data).digest()
        if expected != digest.hex() and expected.rstrip("=") != base64.b32encode(
            digest
        ).decode().lower().rstrip("="):
            raise ArchiveError(f"{field_name} does not match")


def _parse_record(data: bytes) -> dict:
    raw_headers, _, body = data.partition(_BLANK_LINE)
    fields = _parse_warc_headers(raw_headers)
    length = int(fields["content-length"])
    if body[length:] != _BLANK_LINE:
        raise ArchiveError(
            f"content-length is {length}, but the frame does not end with a blank line there"
        )
    payload, http_fields = body[:length], {}
    _check_digest(fields, "warc-block-digest", payload)
    if fields.get("content-type", "").startswith("application/http"):
        raw_http_headers, _, payload = payload.partition(_BLANK_LINE)
        matches = map(
            _FIELD_PATTERN.fullmatch,
            raw_http_headers.decode("latin-1").split("\r\n")[1:],
        )
        http_fields = {
            match[1].lower(): match[2].strip(" \t") for match in matches if match
        }
    if fields["warc-type"] != "revisit" and not fields.keys() & {
        "warc-truncated",
        "warc-segment-number",
    }:
        _check_digest(fields, "warc-payload-digest", payload)
    return {
        "record_type": fields["warc-type"],
        "headers": fields,
        "http_headers": http_fields,
        "payload": payload,
    }


def read_records(stream: BinaryIO, max_bytes: int) -> Iterator[dict]:
    """Yield each record with its ``offset``, or an ``error`` if it is invalid. Only one record is in memory at a time."""
    decompressor = zstandard.ZstdDecompressor()
    offset = 0
    try:
        while frame := _read_frame(stream, max_bytes):
            if frame.startswith(_FRAME_MAGIC):
                try:
                    yield {
                        "offset": offset,
                        **_parse_record(_decompress(decompressor, frame, max_bytes)),
                    }
                except ArchiveError as error:
                    yield {"offset": offset, "error": str(error)}
            elif offset == 0 and frame.startswith(_DICTIONARY_MAGIC):
                is_compressed = frame.startswith(_FRAME_MAGIC, 8)
                dictionary = (
                    _decompress(decompressor, frame[8:], max_bytes)
                    if is_compressed
                    else frame[8:]
                )
                decompressor = zstandard.ZstdDecompressor(
                    zstandard.ZstdCompressionDict(dictionary)
                )
            offset += len(frame)
    except (ArchiveError, zstandard.ZstdError) as error:
        yield {"offset": offset, "error": f"{error}; the rest of the archive is unread"}
