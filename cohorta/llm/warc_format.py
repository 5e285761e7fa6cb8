"""Serialization and parsing of WARC 1.1 records and chunked HTTP bodies."""

import gzip
import io
import re
import zlib
from collections.abc import Iterator, Mapping

_CRLF = b"\r\n"
_CHUNK_SIZE_PATTERN = re.compile(rb"([0-9A-Fa-f]+)[ \t]*(?:;[^\r\n]*)?\r\n")
_CHUNKED_HEADER_PATTERN = re.compile(
    rb"^transfer-encoding:.*\bchunked\s*$", re.IGNORECASE | re.MULTILINE
)


class WarcFormatError(ValueError):
    """Raised when WARC or HTTP data is malformed."""


def format_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a WARC record, omitting header fields whose value is ``None``."""
    header_lines = (
        f"{name}: {value}" for name, value in fields.items() if value is not None
    )
    return (
        "\r\n".join(
            ["WARC/1.1", *header_lines, f"Content-Length: {len(block)}", "", ""]
        ).encode()
        + block
        + _CRLF * 2
    )


def parse_records(archive: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield ``(fields, block)`` for each record in a plain or gzipped archive. Field names are lower-cased."""
    stream = io.BytesIO(archive)
    if archive.startswith(b"\x1f\x8b"):
        stream = gzip.GzipFile(fileobj=stream)
    try:
        while line := stream.readline():
            if line.isspace():
                continue
            if not line.startswith(b"WARC/"):
                raise WarcFormatError("no record header")
            fields, name = {}, ""
            while (line := stream.readline().decode(errors="replace")).strip():
                if line[0] in " \t" and name:
                    fields[name] = f"{fields[name]} {line.strip()}".strip()
                else:
                    name, _, value = line.partition(":")
                    fields[name := name.lower()] = value.strip()
            length = fields.get("content-length", "")
            if not re.fullmatch("[0-9]{1,9}", length) or len(
                block := stream.read(int(length))
            ) < int(length):
                raise WarcFormatError("cut-off record")
            yield fields, block
    except (EOFError, gzip.BadGzipFile, zlib.error) as error:
        raise WarcFormatError("damaged compression") from error


def encode_chunks(payload: bytes, chunk_bytes: int) -> bytes:
    """Encode a payload using HTTP chunked transfer encoding."""
    chunks = (
        payload[offset : offset + chunk_bytes]
        for offset in range(0, len(payload), chunk_bytes)
    )
    return b"".join(b"%x\r\n%b\r\n" % (len(chunk), chunk) for chunk in [*chunks, b""])


def extract_http_payload(message: bytes) -> bytes:
    """Return the body of an HTTP message, stripping any chunked framing, chunk extensions and trailers."""
    headers, separator, body = message.partition(_CRLF * 2)
    if not separator:
        raise WarcFormatError("cut-off HTTP header")
    if not _CHUNKED_HEADER_PATTERN.search(headers):
        return body
    chunks, offset = [], 0
    while size_match := _CHUNK_SIZE_PATTERN.match(body, offset):
        chunk_end = size_match.end() + int(size_match[1], 16)
        if chunk_end == size_match.end():
            return b"".join(chunks)
        if body[chunk_end : chunk_end + 2] != _CRLF:
            break
        chunks.append(body[size_match.end() : chunk_end])
        offset = chunk_end + 2
    raise WarcFormatError("bad chunk framing")
