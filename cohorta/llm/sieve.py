"""Prefilter that drops text that can't be part of a long duplicate substring, so it doesn't need to be indexed.

Identical windows have the same anchor, so a window whose anchor occurs only once in the corpus has no duplicate. All
other windows pass the filter as candidates and may include false positives.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cohorta.llm.batches import Batches, split_batches, run_starts, to_utf8_bytes
from cohorta.llm.corpus import materialize
from cohorta.llm.joins import semi_join_ids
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
from cohorta.llm.winnowing import winnow

ANCHORS_PER_BUCKET = 2**18

# Winnowing allocates several 64-bit values per input byte. At this batch size they fit in the CPU cache.
_MAX_BATCH_BYTES = 2**15
_CHUNK_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "start": pa.int32(), "text": pa.binary()}
)

# The span of consecutive windows that share an anchor, plus its offset in the batch's concatenated text.
_ANCHORED_SPAN_DTYPE = np.dtype([*SPAN_DTYPE.descr, ("anchor", "u8"), ("offset", "i8")])
# Shuffle format of an anchored span. A 32-bit anchor is enough within a bucket: collisions only add false positives.
_OCCURRENCE_DTYPE = np.dtype([*SPAN_DTYPE.descr, ("tag", "u4"), ("shared", "?")])


def seed_length(window: int) -> int:
    """Return the seed length in bytes. Longer seeds match by chance less often; shorter ones produce fewer anchors."""
    return max(1, window // 2)


def anchored_spans(batches: Batches, window: int) -> Iterator[tuple[np.ndarray, bytes]]:
    """Split (``doc_id``, ``start``, ``text``) rows into one span per anchor. Yield the spans and their text buffer."""
    for batch in split_batches(
        _split_long_texts(batches, overlap=window - 1), "text", _MAX_BATCH_BYTES
    ):
        texts = to_utf8_bytes(batch["text"])
        data = b"".join(texts)
        row_ends = np.cumsum([len(text) for text in texts])
        row_starts = np.append(0, row_ends[:-1])
        anchors = winnow(
            np.frombuffer(data, np.uint8).astype(np.uint64), seed_length(window), window
        )
        # The rows are winnowed as one sequence, so windows that cross a row boundary must be dropped.
        offsets = np.union1d(
            anchors.first, row_starts[row_starts <= len(data) - window]
        )
        anchor_idx = np.searchsorted(anchors.first, offsets, "right") - 1
        row_idx = np.searchsorted(row_ends, offsets, "right")
        lengths = (
            np.minimum(anchors.stop[anchor_idx] + window - 1, row_ends[row_idx])
            - offsets
        )
        spans = make_records(
            _ANCHORED_SPAN_DTYPE,
            doc_id=batch["doc_id"].to_numpy()[row_idx],
            start=batch["start"].to_numpy()[row_idx] + offsets - row_starts[row_idx],
            length=lengths,
            anchor=anchors.hashes[anchor_idx],
            offset=offsets,
        )
        yield spans.compress(lengths >= window), data


def shared_stretches(corpus: DataFrame, window: int) -> DataFrame:
    """Return chunks (``doc_id``, ``start``, binary ``text``) covering every byte window that occurs more than once."""
    texts = corpus.selectExpr("doc_id", "0 AS start", "binary(text) AS text")
    total_bytes = texts.selectExpr("sum(octet_length(text))").first()[0] or 0
    buckets = bucket_count(
        2 * total_bytes / (window - seed_length(window) + 2), ANCHORS_PER_BUCKET
    )

    # An occurrence's bucket depends on the other records in its buffer, so task retries need a deterministic order.
    sorted_texts = texts.sortWithinPartitions("doc_id")
    occurrences = sorted_texts.mapInArrow(
        partial(_pack_occurrences, window=window, buckets=buckets), PACKED_BLOCK_SCHEMA
    )
    packed_spans = map_buckets(
        occurrences,
        buckets,
        _OCCURRENCE_DTYPE,
        lambda groups: pack_spans(map(_shared_spans, groups), buckets),
    )
    spans = materialize(spans_per_document(packed_spans, buckets), "shared-spans")
    return (
        semi_join_ids(texts.drop("start"), spans)
        .join(spans, "doc_id")
        .mapInArrow(_extract_chunks, texts.schema)
    )


def _split_long_texts(batches: Batches, overlap: int) -> Batches:
    """Split long texts into overlapping chunks so that every window falls in exactly one chunk."""
    for batch in split_batches(batches, "text"):
        chunks = [
            {
                **row,
                "start": row["start"] + offset,
                "text": row["text"][offset : offset + _MAX_BATCH_BYTES + overlap],
            }
            for row in batch.to_pylist()
            for offset in range(0, len(row["text"]) - overlap, _MAX_BATCH_BYTES)
        ]
        yield pa.RecordBatch.from_pylist(chunks, _CHUNK_SCHEMA)


def _pack_occurrences(batches: Batches, window: int, buckets: int) -> Batches:
    """Route one occurrence of each anchor per buffer to its bucket. The rest are known duplicates and are salted."""
    for spans in buffer_records(spans for spans, _ in anchored_spans(batches, window)):
        is_shared, unique_idx = _find_duplicates(spans["anchor"])
        shuffle_keys = spans["anchor"] + np.arange(1, len(spans) + 1, dtype=np.uint64)
        shuffle_keys[unique_idx] = spans["anchor"][unique_idx]
        occurrences = make_records(
            _OCCURRENCE_DTYPE,
            **span_columns(spans),
            tag=spans["anchor"],
            shared=is_shared
        )
        yield pack_records(occurrences, assign_buckets(shuffle_keys, buckets))


def _shared_spans(sightings: np.ndarray) -> np.ndarray:
    shared = sightings.compress(
        sightings["shared"] | _find_duplicates(sightings["tag"])[0]
    )
    return make_records(SPAN_DTYPE, **span_columns(shared))


def _find_duplicates(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the values that occur more than once, and the index of one occurrence of each distinct value."""
    order = np.argsort(values)
    starts = run_starts(values[order])
    counts = np.diff(starts, append=len(values))
    is_duplicate = np.empty(len(values), bool)
    is_duplicate[order] = np.repeat(counts > 1, counts)
    return is_duplicate, order[starts]


def _extract_chunks(batches: Batches) -> Batches:
    for batch in split_batches(batches, "text"):
        chunks = [
            {
                "doc_id": row["doc_id"],
                "start": start,
                "text": row["text"][start : start + length],
            }
            for row in batch.to_pylist()
            for start, length in zip(row["starts"], row["lengths"])
        ]
        yield pa.RecordBatch.from_pylist(chunks, _CHUNK_SCHEMA)
