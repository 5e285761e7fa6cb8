"""Tests for reading and writing WARC archives. All pages and corrupt records are synthetic."""

import gzip

import pytest
from hypothesis import given
from hypothesis import strategies as st

from cohorta.llm.warc import (
    ArchiveSettings,
    read_archives,
    resolve_revisits,
    write_archives,
)
from cohorta.llm.warc_format import (
    WarcFormatError,
    encode_chunks,
    format_record,
    extract_http_payload,
    parse_records,
)
from cohorta.runtime import create_small_df, materialize
from tests.llm.corpora import collect_by_id, make_text

PAGES_SCHEMA = "page_id long, url string, html string"
CHUNKED_RESPONSE_HEADERS = b"HTTP/1.1 200 OK\r\ntransfer-encoding: Chunked\r\n\r\n"


def round_trip(spark, pages, folder, settings=ArchiveSettings()):
    write_archives(pages, str(folder), settings)
    records = resolve_revisits(
        materialize(read_archives(spark, str(folder)), "records")
    )
    return records.select(
        "page_id", "record_type", "refers_to", "payload", "url", "problem"
    )


def make_segment_record(origin_id, segment_number, block, total_length=None):
    response_headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": origin_id,
        "Content-Type": "application/http",
    }
    continuation_headers = {
        "WARC-Type": "continuation",
        "WARC-Record-ID": f"{origin_id}/{segment_number}",
        "WARC-Segment-Origin-ID": origin_id,
    }
    segment_headers = {
        "WARC-Segment-Number": segment_number,
        "WARC-Segment-Total-Length": total_length,
    }
    return format_record(
        (response_headers if segment_number == 1 else continuation_headers)
        | segment_headers,
        block,
    )


@given(st.binary(), st.integers(1, 20))
def test_chunked_encoding_round_trips(payload, chunk_bytes):
    assert (
        extract_http_payload(
            CHUNKED_RESPONSE_HEADERS + encode_chunks(payload, chunk_bytes)
        )
        == payload
    )


def test_skips_chunk_extensions_and_trailers_and_preserves_unchunked_bodies():
    assert (
        extract_http_payload(
            CHUNKED_RESPONSE_HEADERS
            + b"A;x=1\r\n0123456789\r\n2 \r\n\r\n\r\n0\r\nEnd: 1\r\n\r\n"
        )
        == b"0123456789\r\n"
    )
    assert extract_http_payload(b"HTTP/1.1 200 OK\r\n\r\n1\r\nx") == b"1\r\nx"


@pytest.mark.parametrize(
    "body", [b"", b"3\r\nabc\r\n", b"2\r\nabc\r\n0\r\n\r\n", b"-1\r\n", b"ff\r\nabc"]
)
def test_rejects_malformed_chunked_encoding(body):
    with pytest.raises(WarcFormatError):
        extract_http_payload(CHUNKED_RESPONSE_HEADERS + body)


def test_pages_round_trip_when_segments_span_files(spark, tmp_path):
    pages = {
        page_id: f"WARC/1.1\r\n\r\n0\r\n\r\né\x00{make_text(page_id, 15 * page_id)}"
        for page_id in range(12)
    }
    pages_df = create_small_df(
        spark,
        [(page_id, "http://example.invalid/", html) for page_id, html in pages.items()],
        PAGES_SCHEMA,
    )
    actual = round_trip(
        spark,
        pages_df,
        tmp_path,
        ArchiveSettings(chunk_bytes=37, segment_bytes=64, records_per_file=5),
    )
    assert collect_by_id(actual, "payload", "problem") == {
        page_id: (html.encode(), None) for page_id, html in pages.items()
    }
    records_by_file = [
        list(parse_records(gzip.decompress(path.read_bytes())))
        for path in tmp_path.glob("part-*")
    ]
    assert max(map(len, records_by_file)) == 5
    assert any(
        records[0][0]["warc-type"] == "continuation"
        for records in records_by_file
        if records
    )


def test_large_duplicate_payloads_become_revisits_of_largest_id(
    spark, as_if_large, tmp_path
):
    large, small = "é" * 500, "x" * 999
    pages_df = create_small_df(
        spark,
        [(page_id, None, large if page_id < 30 else small) for page_id in range(33)],
        PAGES_SCHEMA,
    )
    expected = {page_id: ("revisit", 29, large.encode()) for page_id in range(29)} | {
        29: ("response", None, large.encode())
    }
    expected |= {
        page_id: ("response", None, small.encode()) for page_id in range(30, 33)
    }
    assert (
        collect_by_id(
            round_trip(spark, pages_df, tmp_path), "record_type", "refers_to", "payload"
        )
        == expected
    )


def test_segments_are_reassembled_in_order_and_validated(spark, tmp_path):
    block = CHUNKED_RESPONSE_HEADERS + encode_chunks(b"a payload in eleven segments", 9)
    parts = [block[offset : offset + 9] for offset in range(0, 90, 9)] + [block[90:]]

    def make_segments(origin_id, total_length=len(block)):
        return [
            make_segment_record(
                origin_id, number, part, total_length if number == 11 else None
            )
            for number, part in enumerate(parts, 1)
        ]

    records = [
        *make_segments("whole"),
        *make_segments("twice") * 2,
        *make_segments("long", len(block) + 1),
        *make_segments("endless")[:-1],
    ]
    records += [
        *make_segments("headless")[1:],
        *make_segments("gap")[::2],
        *make_segments("torn"),
        make_segment_record("torn", 3, b"other"),
    ]
    (tmp_path / "a.warc").write_bytes(b"".join(reversed(records[::2])))
    (tmp_path / "b.warc.gz").write_bytes(gzip.compress(b"".join(records[1::2])))
    assert collect_by_id(read_archives(spark, str(tmp_path)), "payload", "problem") == {
        **dict.fromkeys(["whole", "twice"], (b"a payload in eleven segments", None)),
        **dict.fromkeys(["endless", "headless", "gap"], (None, "missing segment")),
        "long": (None, "wrong total length"),
        "torn": (None, "conflicting segments"),
    }


def test_reports_corruption_and_keeps_preceding_records(spark, tmp_path):
    valid_record = format_record(
        {"WARC-Type": "resource", "WARC-Record-ID": "good"}, b"text"
    )
    bad_digest_record = format_record(
        {"WARC-Record-ID": "altered", "WARC-Payload-Digest": "sha1:" + "A" * 32},
        b"text",
    )
    (tmp_path / "cut.warc").write_bytes(
        valid_record + bad_digest_record + valid_record[:-6]
    )
    (tmp_path / "cut.warc.gz").write_bytes(gzip.compress(valid_record)[:20])
    rows = read_archives(spark, str(tmp_path)).collect()
    assert {
        (row.record_id, row.payload, row.problem and row.problem.partition(" in ")[0])
        for row in rows
    } == {
        ("good", b"text", None),
        ("altered", None, "wrong digest"),
        (None, None, "cut-off record"),
        (None, None, "damaged compression"),
    }


def test_handles_edge_cases_and_empty_input(spark, tmp_path):
    long_text = make_text(1, 200_000)
    rows = [
        (1, None, None),
        (2, "http://x.invalid/é\r\nA: b", ""),
        (3, "", "a"),
        (3, "", long_text),
        (None, "", "b"),
    ]
    pages_df = create_small_df(spark, rows + rows, PAGES_SCHEMA).selectExpr(
        "*", "1 AS payload", "2 AS refers_to", "3 AS digest"
    )
    assert collect_by_id(
        round_trip(spark, pages_df, tmp_path / "odd"), "url", "payload"
    ) == {
        1: ("about:blank", b""),
        2: ("http://x.invalid/%C3%A9%0D%0AA:%20b", b""),
        3: ("about:blank", long_text.encode()),
    }
    assert round_trip(spark, pages_df.limit(0), tmp_path / "empty").count() == 0
