"""Read and write WARC archives, with support for segmented records, chunked bodies and revisits.

Long records are split into segments to keep each file small enough for one task. A record's segments may span several
files. The reader groups them by origin id, sorts them by segment number and validates the total length. Chunked
encoding is decoded only after reassembly, because chunks can cross segment boundaries.
"""

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator, Mapping, Sequence
from contextlib import suppress
from dataclasses import dataclass
from functools import partial
from string import punctuation
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohorta.llm.batches import flat_map_rows
from cohorta.llm.corpus import deduplicate_by_id, materialize
from cohorta.llm.joins import broadcast_if_small, join_lookup
from cohorta.llm.warc_format import (
    WarcFormatError,
    encode_chunks,
    format_record,
    extract_http_payload,
    parse_records,
)
from cohorta.runtime import repartition_if_small

_HTTP_RESPONSE_HEADER = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n"
# Standard WARC profile for a revisit whose payload is identical to that of an earlier record.
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)

# Maps the reader's output columns to their WARC header fields.
_COLUMN_TO_HEADER = {
    "record_id": "warc-record-id",
    "record_type": "warc-type",
    "page_id": "page-id",
    "url": "warc-target-uri",
    "refers_to_id": "warc-refers-to",
}
_RECORD_SCHEMA = ", ".join(
    [
        *(f"{name} string" for name in _COLUMN_TO_HEADER),
        "payload binary",
        "problem string",
    ]
)
_SEGMENT_SCHEMA = "origin string, number string, total string, fields map<string, string>, block binary"


@dataclass(frozen=True)
class ArchiveSettings:
    """Settings for writing WARC archives."""

    min_revisit_bytes: int = 1000
    """Shorter payloads are not deduplicated, since a revisit record would save no space."""
    chunk_bytes: int = 4096
    segment_bytes: int = 16384
    records_per_file: int = 2048
    """Together with ``segment_bytes``, this bounds the file size."""
    captured_at: str = "1970-01-01T00:00:00Z"
    """The ``WARC-Date`` written to every record."""


def write_archives(
    pages: DataFrame, output_dir: str, settings: ArchiveSettings = ArchiveSettings()
) -> None:
    """Append a record for each page (``page_id``, ``url``, ``html``) to ``output_dir``, one gzip member per record.

    Among pages with identical payloads, the highest id is written as a response and the rest as revisits. Null ``html``
    becomes an empty payload, and a null or empty ``url`` becomes ``about:blank``. Rows with a null id are dropped, and
    duplicate ids keep the greatest ``html``. Other columns are ignored, and empty input writes no records.
    """
    payloads = pages.selectExpr(
        "bigint(page_id) AS page_id",
        "string(url) AS url",
        "binary(coalesce(string(html), '')) AS payload",
    )
    payloads = repartition_if_small(deduplicate_by_id(payloads, "page_id", "payload"))
    with_revisits = payloads.join(
        broadcast_if_small(_find_revisits(payloads, settings.min_revisit_bytes)),
        "page_id",
        "left",
    )
    members = flat_map_rows(
        with_revisits,
        partial(_build_gzip_members, settings=settings),
        "member binary",
        sized_by="payload",
    )
    # The text writer appends a separator to every row, so a NUL separator restores each gzip member's final zero byte.
    writer = members.selectExpr("string(member)").write.option(
        "maxRecordsPerFile", settings.records_per_file
    )
    writer.mode("append").text(output_dir, compression="none", lineSep="\0")


def read_archives(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the logical records from the plain or gzipped archives in ``input_dir``. Each file must fit in task memory.

    The columns are ``record_id``, ``record_type``, ``page_id``, ``url``, ``refers_to_id``, ``payload`` and ``problem``.
    The payload is null for revisits and for records with a ``problem``: missing or conflicting segments, a total length
    mismatch, invalid framing or a digest mismatch. Identical segments are deduplicated. A corrupt file yields the
    records before the corruption, plus a row with only ``problem`` set, which names the file.
    """
    files = spark.read.format("binaryFile").load(input_dir).select("path", "content")
    unsegmented = flat_map_rows(
        files, _read_unsegmented_records, _RECORD_SCHEMA, sized_by="content"
    )
    reassembled = _reassemble_segments(
        flat_map_rows(files, _read_segments, _SEGMENT_SCHEMA, sized_by="content")
    )
    records = unsegmented.union(
        flat_map_rows(
            reassembled, _decode_reassembled_record, _RECORD_SCHEMA, sized_by="block"
        )
    )
    return records.withColumn("page_id", F.col("page_id").try_cast("long"))


def resolve_revisits(
    records: DataFrame, columns: Sequence[str] = ("payload",)
) -> DataFrame:
    """Fill each revisit's ``columns`` from the referenced response, and add that response's page id as ``refers_to``.

    These columns are null if the response is missing. ``records`` is scanned several times, so materialize it first.
    """
    is_revisit = F.expr("record_type <=> 'revisit' AND refers_to_id IS NOT NULL")
    revisits = records.filter(is_revisit).drop(*columns)
    non_revisits = records.filter(~is_revisit)
    reference_counts = revisits.groupBy("refers_to_id").agg(
        F.count("*").alias("n_rows")
    )
    responses = non_revisits.selectExpr(
        "record_id AS refers_to_id", "page_id AS refers_to", *columns
    )
    lookup = materialize(
        reference_counts.join(responses, "refers_to_id", "left").dropDuplicates(
            ["refers_to_id"]
        ),
        "responses",
    )
    resolved = join_lookup(
        revisits, lookup, ["refers_to_id"], spread_by="record_id"
    ).drop("n_rows")
    return non_revisits.unionByName(resolved, allowMissingColumns=True)


def _find_revisits(pages: DataFrame, min_bytes: int) -> DataFrame:
    """Return the pages with duplicate payloads, each with the id of its canonical page as ``refers_to``."""
    large_pages = pages.filter(F.octet_length("payload") >= min_bytes)
    digests = materialize(
        large_pages.select("page_id", F.unhex(F.sha2("payload", 256)).alias("digest")),
        "payload-digests",
    )
    digest_groups = digests.groupBy("digest").agg(
        F.max("page_id").alias("refers_to"), F.count("*").alias("n_rows")
    )
    duplicates = join_lookup(
        digests,
        materialize(digest_groups.filter("n_rows > 1"), "equal-payloads"),
        ["digest"],
        "page_id",
    )
    return materialize(
        duplicates.filter("page_id != refers_to").select("page_id", "refers_to"),
        "revisits",
    )


def _record_id(page_id: int, segment_number: int = 1) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_OID, f'page/{page_id}/{segment_number}').urn}>"


def _build_gzip_members(
    page_id: int,
    url: str | None,
    payload: bytes,
    refers_to: int | None,
    settings: ArchiveSettings,
) -> Iterator[tuple[bytes]]:
    """Yield each of a page's records as a gzip member with its last byte removed.

    That byte is the most significant byte of the uncompressed length, which is zero for records under 16 MiB.
    """
    for record in _build_page_records(page_id, url, payload, refers_to, settings):
        if len(record) >= 2**24:
            raise ValueError(
                f"page {page_id} has a record of 16 MiB or more; lower segment_bytes"
            )
        yield (zlib.compress(record, level=1, wbits=31)[:-1],)


def _build_page_records(
    page_id: int,
    url: str | None,
    payload: bytes,
    refers_to: int | None,
    settings: ArchiveSettings,
) -> Iterator[bytes]:
    common_fields = {
        "WARC-Date": settings.captured_at,
        "WARC-Target-URI": quote(url or "about:blank", safe=punctuation),
    }
    first_fields = {
        "WARC-Record-ID": _record_id(page_id),
        **common_fields,
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(hashlib.sha1(payload).digest()).decode()}",
        "Page-ID": page_id,
        "Content-Type": "application/http; msgtype=response",
    }
    if refers_to is not None:
        revisit_fields = {
            "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
            "WARC-Refers-To": _record_id(refers_to),
        }
        yield format_record(
            {"WARC-Type": "revisit", **first_fields, **revisit_fields},
            _HTTP_RESPONSE_HEADER,
        )
        return

    block = _HTTP_RESPONSE_HEADER + encode_chunks(payload, settings.chunk_bytes)
    segment_bytes = settings.segment_bytes
    segment_fields = {"WARC-Segment-Number": 1 if len(block) > segment_bytes else None}
    yield format_record(
        {"WARC-Type": "response", **first_fields, **segment_fields},
        block[:segment_bytes],
    )
    for segment_number, offset in enumerate(
        range(segment_bytes, len(block), segment_bytes), 2
    ):
        fields = {
            "WARC-Type": "continuation",
            "WARC-Record-ID": _record_id(page_id, segment_number),
            **common_fields,
            "WARC-Segment-Origin-ID": first_fields["WARC-Record-ID"],
            "WARC-Segment-Number": segment_number,
            "WARC-Segment-Total-Length": (
                len(block) if offset + segment_bytes >= len(block) else None
            ),
        }
        yield format_record(fields, block[offset : offset + segment_bytes])


def _read_unsegmented_records(path: str, archive: bytes) -> Iterator[tuple]:
    """Yield the unsegmented records. They are decoded in the task that reads them, which avoids a shuffle."""
    try:
        for fields, block in parse_records(archive):
            if "warc-segment-number" not in fields:
                yield _decode_record(fields, block)
    except WarcFormatError as error:
        yield _build_row({}, None, f"{error} in {path}")


def _read_segments(_: str, archive: bytes) -> Iterator[tuple]:
    """Yield the segments up to the first format error, which ``_read_unsegmented_records`` reports."""
    with suppress(WarcFormatError):
        for fields, block in parse_records(archive):
            if "warc-segment-number" in fields:
                origin = fields.get("warc-segment-origin-id")
                number_and_total = fields["warc-segment-number"], fields.get(
                    "warc-segment-total-length"
                )
                yield origin or fields.get("warc-record-id"), *number_and_total, (
                    None if origin else fields
                ), block


def _reassemble_segments(segments: DataFrame) -> DataFrame:
    """Return the first segment's ``fields``, the concatenated ``block`` and any validation ``problem`` per origin."""
    part_expr = "struct(try_cast(number AS int) AS number, string(block) AS block)"
    grouped = segments.groupBy("origin").agg(
        F.first("fields", ignorenulls=True).alias("fields"),
        F.expr("max(try_cast(total AS long))").alias("total"),
        F.expr(f"sort_array(collect_set({part_expr}))").alias("parts"),
    )
    problem = """
        CASE WHEN size(array_distinct(parts.number)) < size(parts) THEN 'conflicting segments'
             WHEN total IS NULL OR parts.number != sequence(1, size(parts)) THEN 'missing segment'
             WHEN total != octet_length(block) THEN 'wrong total length' END"""
    reassembled = grouped.withColumn(
        "block", F.expr("binary(array_join(parts.block, ''))")
    )
    return reassembled.selectExpr("origin", "fields", "block", f"{problem} AS problem")


def _decode_reassembled_record(
    origin: str, first_fields: list | None, block: bytes, problem: str | None
) -> Iterator[tuple]:
    fields = dict(first_fields or {"warc-record-id": origin})
    yield (
        _build_row(fields, None, problem) if problem else _decode_record(fields, block)
    )


def _decode_record(fields: Mapping[str, str], block: bytes) -> tuple:
    if fields.get("warc-type") == "revisit":
        return _build_row(fields, None, None)
    try:
        payload = (
            extract_http_payload(block)
            if fields.get("content-type", "").startswith("application/http")
            else block
        )
    except WarcFormatError as error:
        return _build_row(fields, None, str(error))
    algorithm, _, expected_digest = (
        fields.get("warc-payload-digest", "").upper().partition(":")
    )
    digest = hashlib.sha1(payload).digest()
    if algorithm == "SHA1" and expected_digest.encode() not in (
        base64.b32encode(digest),
        base64.b16encode(digest),
    ):
        return _build_row(fields, None, "wrong digest")
    return _build_row(fields, payload, None)


def _build_row(
    fields: Mapping[str, str], payload: bytes | None, problem: str | None
) -> tuple:
    return *map(fields.get, _COLUMN_TO_HEADER.values()), payload, problem
