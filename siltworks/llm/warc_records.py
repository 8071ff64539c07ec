"""Serialization and parsing of WARC 1.1 records in the ``.warc.zst`` format.

A file starts with a skippable frame containing a Zstandard dictionary, followed by one frame per record. This allows
random access by offset while compressing nearly as well as a continuous stream.
"""

from __future__ import annotations

import base64
import hashlib
import io
import re
import struct
import uuid
from collections.abc import Iterator
from typing import BinaryIO
from urllib.parse import quote

import zstandard

# Magic number and header layout of the dictionary frame, as defined by the WARC Zstandard format.
_DICTIONARY_MAGIC = 0x184D2A5D
_FRAME_HEADER = "<II"
_FRAME_HEADER_BYTES = struct.calcsize(_FRAME_HEADER)

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_DEFAULT_TARGET_URI = "about:blank"
_MIN_TRAINING_RECORDS = 16
_READ_BYTES = 256 << 10


def _sha1(content: bytes) -> str:
    return base64.b32encode(hashlib.sha1(content).digest()).decode()


def _make_record_id(page_id: int | None, digest: str, date: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{date}/{page_id}/{digest}').urn}>"


def _sanitize_url(url: str | None) -> str:
    """Percent-encode spaces and control characters to prevent header injection."""
    return re.sub(
        r"[\x00-\x20\x7f]", lambda match: quote(match[0]), url or _DEFAULT_TARGET_URI
    )


def format_record(
    page_id: int | None,
    url: str | None,
    payload: bytes,
    date: str,
    original_id: int | None = None,
    original_url: str | None = None,
) -> bytes:
    """Serialize a ``response`` record, or a ``revisit`` record (HTTP headers only) if ``original_id`` is given."""
    digest = _sha1(payload)
    is_revisit = original_id is not None
    block = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % len(payload)
    )
    block += b"" if is_revisit else payload
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _make_record_id(page_id, digest, date),
        "WARC-Date": date,
        "WARC-Target-URI": _sanitize_url(url),
        "WARC-Page-ID": page_id,
        "WARC-Payload-Digest": f"sha1:{digest}",
    }
    if is_revisit:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _make_record_id(original_id, digest, date),
            "WARC-Refers-To-Target-URI": _sanitize_url(original_url),
            "WARC-Refers-To-Date": date,
            "WARC-Refers-To-Page-ID": original_id,
            "WARC-Truncated": "length",
        }
    fields |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    header = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return b"WARC/1.1\r\n%b\r\n%b\r\n\r\n" % (header.encode(), block)


def train_dictionary(records: list[bytes], max_bytes: int, level: int) -> bytes:
    """Train a dictionary of at most ``max_bytes``. Records are repeated if there are too few for the trainer."""
    samples = records * -(-_MIN_TRAINING_RECORDS // len(records))
    return zstandard.train_dictionary(
        max_bytes, samples, k=256, d=8, level=level
    ).as_bytes()


def build_dictionary_frame(dictionary: bytes) -> bytes:
    """Build the leading frame of a file. The dictionary is stored compressed, as the format allows."""
    compressed = zstandard.ZstdCompressor(write_checksum=True).compress(dictionary)
    return struct.pack(_FRAME_HEADER, _DICTIONARY_MAGIC, len(compressed)) + compressed


def open_decompressor(file: BinaryIO) -> zstandard.ZstdDecompressor:
    """Create a decompressor using the file's dictionary, if any, and position the file at its first record."""
    magic, size = struct.unpack(
        _FRAME_HEADER, file.read(_FRAME_HEADER_BYTES).ljust(_FRAME_HEADER_BYTES)
    )
    if magic != _DICTIONARY_MAGIC:
        file.seek(0)
        return zstandard.ZstdDecompressor()
    dictionary = file.read(size)
    if dictionary.startswith(zstandard.FRAME_HEADER):
        dictionary = zstandard.ZstdDecompressor().decompressobj().decompress(dictionary)
    return zstandard.ZstdDecompressor(
        dict_data=zstandard.ZstdCompressionDict(dictionary)
    )


def _read_headers(stream: BinaryIO) -> dict[str, str]:
    """Read headers up to the next blank line into a dict keyed by lowercase name."""
    fields = {}
    while line := stream.readline().rstrip(b"\r\n"):
        name, _, value = line.partition(b":")
        fields[name.lower().decode(errors="replace")] = value.strip().decode(
            errors="replace"
        )
    return fields


def _record_to_row(fields: dict[str, str], block: BinaryIO) -> dict:
    def parse_int(text: str | None) -> int | None:
        return int(text) if text else None

    http_headers = _read_headers(block)
    payload = block.read()
    is_revisit = fields["warc-type"] == "revisit"
    return {
        "page_id": parse_int(fields.get("warc-page-id")),
        "url": fields.get("warc-target-uri"),
        "record_type": fields["warc-type"],
        "refers_to": parse_int(fields.get("warc-refers-to-page-id")),
        "payload_bytes": (
            parse_int(http_headers.get("content-length"))
            if is_revisit
            else len(payload)
        ),
        "payload_digest": (
            fields.get("warc-payload-digest", "").removeprefix("sha1:")
            if is_revisit
            else _sha1(payload)
        ),
        "payload": None if is_revisit else payload,
    }


class _ZstdFrameReader(io.RawIOBase):
    """Stream of a file's decompressed frames. Unlike the zstandard library's reader, it detects truncated frames."""

    def __init__(self, file: BinaryIO):
        self._parts = self._decompress(file)
        self._part = io.BytesIO()

    @staticmethod
    def _decompress(file: BinaryIO) -> Iterator[bytes]:
        decompressor = open_decompressor(file)
        frame = None
        pending = b""
        while pending := pending or file.read(_READ_BYTES):
            frame = (
                decompressor.decompressobj() if frame is None or frame.eof else frame
            )
            yield frame.decompress(pending)
            pending = frame.unused_data
        if frame is not None and not frame.eof:
            raise ValueError("damaged WARC file: its last frame is cut short")

    def readable(self) -> bool:
        return True

    def readinto(self, buffer) -> int:
        while (
            not (bytes_read := self._part.readinto(buffer))
            and (chunk := next(self._parts, None)) is not None
        ):
            self._part = io.BytesIO(chunk)
        return bytes_read


def parse_records(file: BinaryIO) -> Iterator[dict]:
    """Yield the response and revisit records in a file. Raises an error if the file is corrupt."""
    stream = io.BufferedReader(_ZstdFrameReader(file))
    while version := stream.readline():
        fields = _read_headers(stream)
        block = stream.read(int(fields.get("content-length", 0)))
        if not version.startswith(b"WARC/") or stream.read(4) != b"\r\n\r\n":
            raise ValueError(f"damaged WARC record {fields.get('warc-record-id', '')}")
        if fields.get("warc-type") in ("response", "revisit"):
            yield _record_to_row(fields, io.BytesIO(block))
