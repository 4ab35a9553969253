"""Encode and decode WARC records (ISO 28500), with one gzip member per record."""

import base64
import hashlib
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple

_END_OF_HEADERS = _END_OF_RECORD = b"\r\n\r\n"
_GZIP = zlib.MAX_WBITS | 16
_CHUNK_BYTES = 2**16


class DamagedRecordError(ValueError):
    """Raised when a record is truncated, is malformed or fails digest verification."""


class Record(NamedTuple):
    """A WARC record starting at byte `offset` of its file. If `problem` is set, the headers and payload are None."""

    offset: int
    headers: dict[str, str] | None = None
    http_headers: dict[str, str] | None = None
    payload: bytes | None = None
    problem: str | None = None


def labelled_digest(content: bytes) -> str:
    """Return the SHA-1 digest of `content` in WARC header format, `sha1:<base32>`."""
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def encode_headers(start_line: str, fields: Mapping[str, object]) -> bytes:
    """Encode a WARC or HTTP header block, omitting null fields and percent-encoding line breaks in values."""
    lines = [
        start_line,
        *[f"{name}: {value}" for name, value in fields.items() if value is not None],
    ]
    return (
        "\r\n".join(
            line.replace("\r", "%0D").replace("\n", "%0A") for line in lines
        ).encode()
        + _END_OF_HEADERS
    )


def encode_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Encode a record as a single gzip member."""
    framing = {
        "WARC-Block-Digest": labelled_digest(block),
        "Content-Length": len(block),
    }
    return zlib.compress(
        encode_headers("WARC/1.1", {**fields, **framing}) + block + _END_OF_RECORD,
        wbits=_GZIP,
    )


def _split_headers(content: bytes) -> tuple[dict[str, str], bytes]:
    """Split `content` into its headers, keyed by lowercase name, and the remaining bytes."""
    header_bytes, _, body = content.partition(_END_OF_HEADERS)
    unfolded = (
        header_bytes.decode(errors="replace")
        .replace("\r\n ", " ")
        .replace("\r\n\t", " ")
    )
    fields = (line.partition(":") for line in unfolded.split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in fields}, body


def _verify(headers: Mapping[str, str], field: str, content: bytes) -> None:
    if field not in headers:
        return
    label, _, expected = headers[field].partition(":")
    algorithm = label.lower().replace("-", "")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        raise DamagedRecordError(f"{field} uses the unknown algorithm {label}")
    digest = hashlib.new(algorithm, content).digest()
    if expected.upper().rstrip("=") not in (
        base64.b32encode(digest).decode().rstrip("="),
        digest.hex().upper(),
    ):
        raise DamagedRecordError(f"{field} does not match")


def _decode(offset: int, member: bytes) -> Record:
    headers, body = _split_headers(member)
    length = headers.get("content-length", "")
    if not member.startswith(b"WARC/") or not length.isdecimal():
        raise DamagedRecordError("not a WARC record")
    block = body[: int(length)]
    terminator = body[int(length) :]
    if terminator != _END_OF_RECORD:
        raise DamagedRecordError("content-length does not match")
    _verify(headers, "warc-block-digest", block)
    is_http = headers.get("content-type", "").startswith("application/http")
    http_headers, payload = _split_headers(block) if is_http else (None, block)
    if headers.get("warc-type") == "revisit":
        return Record(offset, headers, http_headers)
    if "warc-truncated" not in headers:
        _verify(headers, "warc-payload-digest", payload)
    return Record(offset, headers, http_headers, payload)


def _decompress_member(
    stream: BinaryIO, pending: bytes, max_bytes: int
) -> tuple[bytes, int, bytes]:
    """Decompress the gzip member starting in `pending`. Return its content, compressed size and unconsumed bytes."""
    decompressor = zlib.decompressobj(_GZIP)
    content = bytearray()
    compressed_size = 0
    while not decompressor.eof:
        if not (chunk := pending or stream.read(_CHUNK_BYTES)):
            raise DamagedRecordError("the file ends inside a record")
        content += decompressor.decompress(chunk, max_bytes + 1 - len(content))
        if len(content) > max_bytes:
            raise DamagedRecordError(f"a record is larger than {max_bytes} bytes")
        pending = decompressor.unused_data
        compressed_size += len(chunk) - len(pending)
    return bytes(content), compressed_size, pending


def read_records(stream: BinaryIO, max_record_bytes: int) -> Iterator[Record]:
    """Yield a file's records in order, keeping one in memory at a time.

    Reading continues after a length or digest mismatch. It stops at a gzip member that cannot be decompressed,
    because the offset of the next member is then unknown.
    """
    offset, pending = 0, b""
    while pending := pending or stream.read(_CHUNK_BYTES):
        try:
            member, compressed_size, pending = _decompress_member(
                stream, pending, max_record_bytes
            )
        except (zlib.error, DamagedRecordError) as error:
            yield Record(offset, problem=f"unreadable from here on: {error}")
            return
        try:
            yield _decode(offset, member)
        except DamagedRecordError as error:
            yield Record(offset, problem=str(error))
        offset += compressed_size
