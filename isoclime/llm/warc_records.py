"""Encode and decode WARC records (ISO 28500), one gzip member per record."""

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from typing import BinaryIO

_CHUNK_BYTES = 1 << 16
_GZIP = 16 + zlib.MAX_WBITS
_GZIP_MAGIC = b"\x1f\x8b\x08"
_BLANK_LINE = b"\r\n\r\n"
_DIGESTS = ("md5", "sha1", "sha256", "sha512")
_ESCAPED_CONTROLS = {code: f"%{code:02X}" for code in (*range(0x20), 0x7F)}
_FOLD = re.compile(r"\r\n[ \t]+")
_LENGTH = re.compile("[0-9]{1,18}")


class CorruptRecordError(ValueError):
    """Raised when a record cannot be decompressed, has invalid framing or fails digest verification."""


@dataclass
class Record:
    """A WARC record's gzip member location, headers (keyed by lowercase name), payload and any parse error."""

    offset: int
    length: int = 0
    headers: Mapping[str, str] = field(default_factory=dict)
    payload: bytes | None = None
    payload_sha1: str | None = None
    problem: str | None = None


def sha1_base32(content: bytes) -> str:
    return base64.b32encode(hashlib.sha1(content).digest()).decode()


def encode_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Encode a record as one gzip member, omitting null headers and percent-encoding control characters in the rest."""
    headers = {
        **headers,
        "WARC-Block-Digest": f"sha1:{sha1_base32(block)}",
        "Content-Length": len(block),
    }
    lines = (f"{name}: {value}" for name, value in headers.items() if value is not None)
    escaped_lines = (
        line if line.isprintable() else line.translate(_ESCAPED_CONTROLS)
        for line in lines
    )
    return zlib.compress(
        "\r\n".join(["WARC/1.1", *escaped_lines]).encode()
        + _BLANK_LINE
        + block
        + _BLANK_LINE,
        wbits=_GZIP,
    )


def read_records(stream: BinaryIO, max_record_bytes: int) -> Iterator[Record]:
    """Yield a record for each gzip member of a seekable stream, in order, keeping one in memory at a time.

    If a member cannot be decompressed, reading resumes at the next gzip header.
    """
    offset, buffer = 0, b""
    while buffer := buffer or stream.read(_CHUNK_BYTES):
        record = Record(offset)
        try:
            content, buffer = _decompress_member(stream, buffer, max_record_bytes)
            _parse_record(content, record, max_record_bytes)
        except zlib.error as error:
            record.problem, buffer = f"damaged gzip member: {error}", _seek_next_member(
                stream, offset + 1
            )
        except CorruptRecordError as error:
            record.problem = str(error)
        offset = stream.tell() - len(buffer)
        record.length = offset - record.offset
        yield record


def _decompress_member(
    stream: BinaryIO, buffer: bytes, max_bytes: int
) -> tuple[bytes, bytes]:
    """Return a member's decompressed content, truncated shortly after `max_bytes`, and any bytes read past its end."""
    decompressor = zlib.decompressobj(_GZIP)
    content = bytearray()
    while not decompressor.eof:
        buffer = buffer or stream.read(_CHUNK_BYTES)
        decompressed = decompressor.decompress(buffer, _CHUNK_BYTES)
        if not (buffer or decompressed or decompressor.eof):
            raise zlib.error("the file ends inside it")
        if len(content) <= max_bytes:
            content += decompressed
        buffer = decompressor.unconsumed_tail
    return bytes(content), decompressor.unused_data


def _seek_next_member(stream: BinaryIO, offset: int) -> bytes:
    stream.seek(offset)
    window = b""
    while chunk := stream.read(_CHUNK_BYTES):
        window = window[1 - len(_GZIP_MAGIC) :] + chunk
        if (start := window.find(_GZIP_MAGIC)) >= 0:
            return window[start:]
    return b""


def _parse_record(content: bytes, record: Record, max_bytes: int) -> None:
    header_bytes, _, body = content.partition(_BLANK_LINE)
    version, *lines = _FOLD.sub(" ", header_bytes.decode(errors="replace")).split(
        "\r\n"
    )
    if not version.startswith("WARC/"):
        raise CorruptRecordError("the member holds no WARC record")
    fields = (line.partition(":") for line in lines)
    record.headers = headers = {
        name.strip().lower(): value.strip(" \t") for name, _, value in fields
    }

    if len(content) > max_bytes:
        raise CorruptRecordError(f"the record is larger than {max_bytes} bytes")
    length = headers.get("content-length", "")
    if not _LENGTH.fullmatch(length) or body[int(length) :] != _BLANK_LINE:
        raise CorruptRecordError("Content-Length doesn't frame the record")
    block = body[: int(length)]
    _verify_digest(block, headers, "warc-block-digest")

    # A revisit's payload digest refers to another record's payload, so it can't be verified here.
    if headers.get("warc-type") != "revisit":
        is_http = headers.get("content-type", "").lower().startswith("application/http")
        payload = block.partition(_BLANK_LINE)[2] if is_http else block
        sha1 = sha1_base32(payload)
        if headers.get("warc-payload-digest") != f"sha1:{sha1}":
            _verify_digest(payload, headers, "warc-payload-digest")
        record.payload, record.payload_sha1 = payload, sha1


def _verify_digest(content: bytes, headers: Mapping[str, str], header: str) -> None:
    if header not in headers:
        return
    algorithm, _, expected = headers[header].lower().replace("-", "").partition(":")
    if algorithm not in _DIGESTS:
        raise CorruptRecordError(f"{header} names an unknown algorithm")
    digest = hashlib.new(algorithm, content).digest()
    if expected.rstrip("=") not in (
        base64.b32encode(digest).decode().lower().rstrip("="),
        digest.hex(),
    ):
        raise CorruptRecordError(f"{header} doesn't match")
