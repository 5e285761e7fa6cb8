"""Byte-level substring deduplication using tiered suffix arrays.

Suffixes are sharded by the anchor of their first ``min_bytes`` bytes, so matching suffixes land in the same shard.
Consecutive suffixes usually share an anchor and are shuffled together as one text *fragment*. Each shard processes its
suffixes in batches, in document id order: it builds a suffix array for the batch, merge-scans it against the existing
levels, and adds it as a new level (see ``suffix_index``).

Shard size stays bounded for any corpus. The shard count scales with the amount of text that passes the ``sieve``
prefilter. To avoid skew, the suffixes of a hot anchor are deduplicated within each task and then sharded individually
by a hash of their first ``min_bytes`` bytes.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from cohorta.llm.batches import Batches, flat_map_rows
from cohorta.llm.corpus import materialize_result, prepare_corpus
from cohorta.llm.joins import left_join_details
from cohorta.llm.parcels import (
    PACKED_BLOCK_SCHEMA,
    SPAN_DTYPE,
    bucket_count,
    assign_buckets,
    buffer_records,
    map_buckets,
    pack_records,
    pack_spans,
    make_records,
    span_columns,
    spans_per_document,
)
from cohorta.llm.sieve import anchored_spans, seed_length, shared_stretches
from cohorta.llm.suffix_index import TieredSuffixIndex, sliding_byte_windows

MAX_HOT_ANCHORS = 2**20

_ANCHOR_COUNT_DTYPE = np.dtype([("anchor", "u8"), ("suffixes", "i8")])


@dataclass(frozen=True)
class IndexLayout:
    """Index sizes, measured in suffixes. They bound memory use per task and never affect the result."""

    shard: int = 2**19
    batch: int = 2**16
    crowded_anchor: int = 2**17


def find_repeated_spans(
    documents: DataFrame, min_bytes: int = 50, layout: IndexLayout = IndexLayout()
) -> DataFrame:
    """Return the ``starts`` and ``lengths`` of the maximal spans of repeated UTF-8 bytes in each document that has any.

    A byte is repeated if it is part of a ``min_bytes``-long substring that also occurs in a document with a smaller id.
    """
    return _find_corpus_spans(prepare_corpus(documents), min_bytes, layout)


def remove_repeated_bytes(
    documents: DataFrame, min_bytes: int = 50, layout: IndexLayout = IndexLayout()
) -> DataFrame:
    """Remove repeated spans and return ``n_bytes``, ``n_removed``, ``n_spans`` and the ``kept`` bytes per document.

    Matches are detected on the original input, may overlap, and never cross document boundaries. Repeats within a
    single document are ignored. A match may end inside a multibyte character, so ``kept`` is binary. Null text is
    treated as empty.

    Rows with a null id are dropped, and for duplicate ids the lexicographically greatest text is used. Long texts are
    not truncated, other columns are ignored, and empty input returns no rows.
    """
    corpus = prepare_corpus(documents)
    spans = materialize_result(
        corpus.sparkSession,
        partial(_find_corpus_spans, corpus, min_bytes, layout),
        "repeated-spans",
    )
    texts = left_join_details(corpus, spans).selectExpr(
        "doc_id", "binary(text) AS text", "starts", "lengths"
    )
    return flat_map_rows(
        texts,
        _remove_byte_spans,
        "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary",
        sized_by="text",
    )


def _find_corpus_spans(
    corpus: DataFrame, min_bytes: int, layout: IndexLayout
) -> DataFrame:
    if min_bytes < 1:
        raise ValueError("min_bytes must be at least 1")
    chunks = materialize_result(
        corpus.sparkSession, partial(shared_stretches, corpus, min_bytes), "stretches"
    )
    n_suffixes = (
        chunks.selectExpr(f"sum(octet_length(text) - {min_bytes - 1})").first()[0] or 0
    )
    n_shards = bucket_count(n_suffixes, layout.shard)
    hot_anchors = corpus.sparkSession.sparkContext.broadcast(
        _find_hot_anchors(chunks, min_bytes, n_shards, layout)
    )

    def search_shards(shards: Iterator[np.ndarray]) -> Batches:
        return pack_spans(
            map(
                partial(_search_shard, min_bytes=min_bytes, batch=layout.batch), shards
            ),
            n_shards,
        )

    packed_fragments = chunks.mapInArrow(
        lambda batches: pack_fragments(batches, hot_anchors.value, min_bytes, n_shards),
        PACKED_BLOCK_SCHEMA,
    )
    return spans_per_document(
        map_buckets(
            packed_fragments, n_shards, _fragment_dtype(min_bytes), search_shards
        ),
        n_shards,
    )


def _fragment_dtype(min_bytes: int) -> np.dtype:
    """Return the dtype of a span with its zero-padded bytes. A ``copy`` of an earlier document's fragment has none."""
    max_length = 2 * min_bytes - seed_length(min_bytes)
    return np.dtype(
        [*SPAN_DTYPE.descr, ("anchor", "u8"), ("copy", "?"), ("data", f"S{max_length}")]
    )


def _find_hot_anchors(
    chunks: DataFrame, min_bytes: int, buckets: int, layout: IndexLayout
) -> np.ndarray:
    """Return up to ``MAX_HOT_ANCHORS`` anchors with too many suffixes for one shard, by descending suffix count."""

    def sum_by_anchor(anchors: np.ndarray, suffix_counts: np.ndarray) -> np.ndarray:
        unique_anchors, inverse = np.unique(anchors, return_inverse=True)
        return make_records(
            _ANCHOR_COUNT_DTYPE,
            anchor=unique_anchors,
            suffixes=np.bincount(inverse, suffix_counts),
        )

    def pack_partial_counts(batches: Batches) -> Batches:
        for spans in buffer_records(
            spans for spans, _ in anchored_spans(batches, min_bytes)
        ):
            counts = sum_by_anchor(spans["anchor"], spans["length"] - min_bytes + 1)
            yield pack_records(counts, assign_buckets(counts["anchor"], buckets))

    def merge_and_filter_counts(bucket_counts: Iterator[np.ndarray]) -> Batches:
        for counts in bucket_counts:
            totals = sum_by_anchor(counts["anchor"], counts["suffixes"])
            totals = totals.compress(totals["suffixes"] > layout.crowded_anchor)
            yield pa.record_batch(
                {
                    name: totals[name].astype(np.int64)
                    for name in _ANCHOR_COUNT_DTYPE.names
                }
            )

    totals = map_buckets(
        chunks.mapInArrow(pack_partial_counts, PACKED_BLOCK_SCHEMA),
        buckets,
        _ANCHOR_COUNT_DTYPE,
        merge_and_filter_counts,
        "anchor long, suffixes long",
    )
    top_anchors = (
        totals.orderBy(F.desc("suffixes"), "anchor").limit(MAX_HOT_ANCHORS).toArrow()
    )
    return top_anchors["anchor"].to_numpy().astype(np.uint64)


def _extract_fragments(batches: Batches, min_bytes: int) -> Iterator[np.ndarray]:
    dtype = _fragment_dtype(min_bytes)
    width = dtype["data"].itemsize
    for spans, data in anchored_spans(batches, min_bytes):
        padded = sliding_byte_windows(data + bytes(width), width)[spans["offset"]]
        padded.view(np.uint8).reshape(-1, width)[
            np.arange(width) >= spans["length"][:, None]
        ] = 0
        yield make_records(
            dtype, **span_columns(spans), anchor=spans["anchor"], data=padded
        )


def _mark_duplicate_fragments(pieces: np.ndarray) -> np.ndarray:
    """Mark fragments that duplicate one from an earlier document in this buffer. Only the earliest needs indexing."""
    data = pieces["data"].copy()
    values = pa.FixedSizeBinaryArray.from_buffers(
        pa.binary(data.itemsize), len(data), [None, pa.py_buffer(data)]
    )
    content_ids = values.dictionary_encode().indices.to_numpy().astype(np.int64)
    _, group_ids = np.unique(content_ids << 32 | pieces["length"], return_inverse=True)
    min_doc_ids = np.full(len(pieces), np.iinfo(np.int64).max)
    np.minimum.at(min_doc_ids, group_ids, pieces["doc_id"])
    pieces["copy"] = pieces["doc_id"] > min_doc_ids[group_ids]
    pieces["data"][pieces["copy"]] = b""
    return pieces


def _split_into_suffixes(pieces: np.ndarray, min_bytes: int) -> Iterator[np.ndarray]:
    """Yield one fragment per suffix, with a hash of all its bytes as anchor, in arrays no larger than ``pieces``."""
    for part in filter(len, np.array_split(pieces, min_bytes)):
        fragment_idx, offsets = _suffix_positions(part, min_bytes)
        data = sliding_byte_windows(part["data"].tobytes(), min_bytes)[
            fragment_idx * part["data"].itemsize + offsets
        ]
        anchors = np.fromiter(map(xxh3_64_intdigest, data.tolist()), np.uint64)
        position_fields = {
            "doc_id": part["doc_id"][fragment_idx],
            "start": part["start"][fragment_idx] + offsets,
        }
        yield make_records(
            part.dtype, **position_fields, length=min_bytes, anchor=anchors, data=data
        )


def _split_hot_anchors(
    pieces: np.ndarray, hot_anchors: np.ndarray, min_bytes: int
) -> Iterator[np.ndarray]:
    """Mark duplicates among hot-anchor fragments, split the unmarked ones into suffixes, and mark duplicates again."""
    is_hot = np.isin(pieces["anchor"], hot_anchors)
    yield pieces.compress(~is_hot)
    hot_fragments = _mark_duplicate_fragments(pieces.compress(is_hot))
    yield hot_fragments.compress(hot_fragments["copy"])
    yield from map(
        _mark_duplicate_fragments,
        buffer_records(
            _split_into_suffixes(
                hot_fragments.compress(~hot_fragments["copy"]), min_bytes
            )
        ),
    )


def pack_fragments(
    chunks: Batches, hot_anchors: np.ndarray, min_bytes: int, n_shards: int
) -> Batches:
    """Pack fragments into blocks, sharded by anchor. Known duplicates can go to any shard, so their keys are salted.

    Anchors are only needed for routing and are zeroed before the shuffle.
    """
    parts = (
        part
        for buffer in buffer_records(_extract_fragments(chunks, min_bytes))
        for part in _split_hot_anchors(buffer, hot_anchors, min_bytes)
    )
    for fragments in buffer_records(parts):
        shuffle_keys = fragments["anchor"] + fragments["copy"] * np.arange(
            len(fragments), dtype=np.uint64
        )
        fragments["anchor"] = 0
        yield pack_records(fragments, assign_buckets(shuffle_keys, n_shards))


def _suffix_positions(
    pieces: np.ndarray, min_bytes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the fragment index and the offset within that fragment for each suffix of at least ``min_bytes`` bytes."""
    counts = pieces["length"].astype(np.int64) - min_bytes + 1
    fragment_idx = np.repeat(np.arange(len(pieces)), counts)
    return (
        fragment_idx,
        np.arange(len(fragment_idx)) - (counts.cumsum() - counts)[fragment_idx],
    )


def _search_shard(pieces: np.ndarray, min_bytes: int, batch: int) -> np.ndarray:
    """Return the spans of the shard's suffixes that match a suffix from an earlier document."""
    duplicate_spans = make_records(
        SPAN_DTYPE, **span_columns(pieces.compress(pieces["copy"]))
    )
    pieces = pieces.compress(~pieces["copy"])
    if not len(pieces):
        return duplicate_spans
    pieces = pieces.take(np.argsort(pieces["doc_id"]))
    fragment_idx, offsets = _suffix_positions(pieces, min_bytes)
    width = pieces["data"].itemsize
    doc_ids = pieces["doc_id"].copy()
    positions = fragment_idx * width + offsets

    index = TieredSuffixIndex(pieces["data"].tobytes(), min_bytes)
    earliest = np.concatenate(
        [index.add(positions[i : i + batch]) for i in range(0, len(positions), batch)]
    )

    matched = positions[doc_ids[earliest // width] < doc_ids[fragment_idx]]
    run_start_idx = np.flatnonzero(
        (np.diff(matched, prepend=-2) > 1) | (matched % width == 0)
    )
    fragment_idx, offsets = np.divmod(matched[run_start_idx], width)
    lengths = np.diff(run_start_idx, append=len(matched)) + min_bytes - 1
    matched_spans = make_records(
        SPAN_DTYPE,
        doc_id=doc_ids[fragment_idx],
        start=pieces["start"][fragment_idx] + offsets,
        length=lengths,
    )
    return np.concatenate([duplicate_spans, matched_spans])


def _remove_byte_spans(
    doc_id: int, text: bytes, starts: list[int] | None, lengths: list[int] | None
) -> Iterator[tuple]:
    starts, lengths = starts or [], lengths or []
    kept_starts = [0, *(start + length for start, length in zip(starts, lengths))]
    kept_bytes = b"".join(
        text[begin:end] for begin, end in zip(kept_starts, [*starts, len(text)])
    )
    yield doc_id, len(text), sum(lengths), len(starts), kept_bytes
