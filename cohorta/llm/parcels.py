"""Shuffle large numbers of small records as compressed blocks.

With one record for every few bytes of text, Spark rows would take several times the size of the corpus. Instead, each
task buffers its records, sorts them by bucket, and emits one row per bucket with a columnar block (``parcel``).
"""

import math
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from cohorta.llm.batches import Batches, run_starts
from cohorta.llm.winnowing import mix64

PACKED_BLOCK_SCHEMA = "bucket long, parcel binary"
BUFFER_BYTES = 16 * 2**20
BUCKETS_PER_TASK = 8

# A byte range within a document, from ``start`` to ``start + length - 1`` inclusive.
SPAN_DTYPE = np.dtype([("doc_id", "i8"), ("start", "i4"), ("length", "i4")])


def bucket_count(n_records: float, records_per_bucket: int) -> int:
    """Return the number of buckets needed for ``n_records`` at about ``records_per_bucket`` each."""
    return max(1, math.ceil(n_records / records_per_bucket))


def assign_buckets(keys: np.ndarray, buckets: int) -> np.ndarray:
    """Hash each 64-bit key to a bucket id."""
    return (mix64(keys) % np.uint64(buckets)).astype(np.int64)


def make_records(dtype: np.dtype, **columns: np.ndarray) -> np.ndarray:
    """Build a structured array from the given columns, zero-filling the remaining fields."""
    records = np.zeros(len(next(iter(columns.values()))), dtype)
    for name, values in columns.items():
        records[name] = values
    return records


def span_columns(records: np.ndarray) -> dict[str, np.ndarray]:
    """Return the columns that identify each record's document and byte range."""
    return {name: records[name] for name in SPAN_DTYPE.names}


def buffer_records(chunks: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    """Concatenate record arrays, flushing whenever the buffer reaches ``BUFFER_BYTES`` and at the end of the input."""
    buffer, buffered_bytes = [], 0
    for chunk in filter(len, chunks):
        buffer.append(chunk)
        buffered_bytes += chunk.nbytes
        if buffered_bytes >= BUFFER_BYTES:
            records = np.concatenate(buffer)
            buffer = []
            buffered_bytes = 0
            yield records
    if buffer:
        yield np.concatenate(buffer)


def pack_records(records: np.ndarray, buckets: np.ndarray) -> pa.RecordBatch:
    """Serialize records into one compressed block per non-empty bucket."""
    order = np.argsort(buckets.astype(np.min_scalar_type(buckets.max())), kind="stable")
    buckets, starts = buckets[order], run_starts(buckets[order])
    compress = zstandard.ZstdCompressor(level=1).compress
    blocks = []
    for start, stop in pairwise([*starts, len(order)]):
        bucket_records = records.take(order[start:stop])
        blocks.append(
            compress(
                b"".join(
                    _byte_planes(bucket_records[name].copy()).tobytes()
                    for name in bucket_records.dtype.names
                )
            )
        )
    return pa.record_batch(
        {"bucket": buckets[starts], "parcel": pa.array(blocks, pa.binary())}
    )


def map_buckets(
    blocks: DataFrame,
    buckets: int,
    dtype: np.dtype,
    func: Callable[[Iterator[np.ndarray]], Batches],
    schema: str = PACKED_BLOCK_SCHEMA,
) -> DataFrame:
    """Shuffle blocks by bucket and apply ``func`` to each partition, passing it one bucket's records at a time.

    Buckets are assigned to partitions round-robin, and the partition count scales with the bucket count.
    """

    def iter_buckets(batches: Batches) -> Iterator[np.ndarray]:
        rows = (
            row
            for batch in batches
            for row in zip(batch["bucket"].to_pylist(), batch["parcel"])
        )
        for _, bucket_rows in groupby(rows, itemgetter(0)):
            yield np.concatenate(
                [_unpack_records(block.as_py(), dtype) for _, block in bucket_rows],
                dtype=dtype,
            )

    parallelism = blocks.sparkSession.sparkContext.defaultParallelism
    n_partitions = min(buckets, max(parallelism, buckets // BUCKETS_PER_TASK))
    sorted_blocks = blocks.repartitionById(
        n_partitions, blocks["bucket"].cast("int")
    ).sortWithinPartitions("bucket")
    return sorted_blocks.mapInArrow(lambda batches: func(iter_buckets(batches)), schema)


def pack_spans(chunks: Iterable[np.ndarray], buckets: int) -> Batches:
    """Merge spans and pack them into blocks bucketed by ``doc_id``."""
    for spans in buffer_records(chunks):
        spans = merge_spans(spans)
        yield pack_records(spans, assign_buckets(spans["doc_id"], buckets))


def spans_per_document(blocks: DataFrame, buckets: int) -> DataFrame:
    """Aggregate the blocks from ``pack_spans`` into the ``starts`` and ``lengths`` of each document's merged spans."""

    def collect_spans(buckets: Iterator[np.ndarray]) -> Batches:
        for spans in map(merge_spans, buckets):
            doc_offsets = run_starts(spans["doc_id"])
            offsets = pa.array(np.append(doc_offsets, len(spans)), pa.int32())
            starts, lengths = (
                pa.ListArray.from_arrays(offsets, spans[name].copy())
                for name in ("start", "length")
            )
            yield pa.record_batch(
                {
                    "doc_id": spans["doc_id"][doc_offsets],
                    "starts": starts,
                    "lengths": lengths,
                }
            )

    return map_buckets(
        blocks,
        buckets,
        SPAN_DTYPE,
        collect_spans,
        "doc_id long, starts array<int>, lengths array<int>",
    )


def merge_spans(spans: np.ndarray) -> np.ndarray:
    """Merge overlapping or adjacent spans and return them sorted by document and start."""
    doc_ids, doc_indices = np.unique(spans["doc_id"], return_inverse=True)
    starts = (doc_indices << 32) + spans["start"]
    starts, stops = np.sort(starts), np.sort(starts + spans["length"])
    gaps = np.flatnonzero(starts[1:] > stops[:-1])
    starts = np.append(starts[:1], starts[gaps + 1])
    stops = np.append(stops[gaps], stops[-1:])
    return make_records(
        SPAN_DTYPE,
        doc_id=doc_ids[starts >> 32],
        start=starts & 0xFFFFFFFF,
        length=stops - starts,
    )


def _byte_planes(column: np.ndarray) -> np.ndarray:
    """Return a byte view of a column. Integers are transposed into byte planes (byte shuffle) to compress better."""
    matrix = column.view(np.uint8).reshape(len(column), -1)
    return matrix.T if column.dtype.kind in "iu" else matrix


def _unpack_records(block: bytes, dtype: np.dtype) -> np.ndarray:
    data = np.frombuffer(zstandard.decompress(block), np.uint8)
    records = np.empty(len(data) // dtype.itemsize, dtype)
    for name, (field_dtype, offset) in dtype.fields.items():
        column = np.empty(len(records), field_dtype)
        planes = _byte_planes(column)
        planes[:] = data[offset * len(records) :][: column.nbytes].reshape(planes.shape)
        records[name] = column
    return records
