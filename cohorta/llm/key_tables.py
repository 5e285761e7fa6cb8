"""Count the keys extracted from texts, and sum per-key values for each document.

A language model is a lookup table of such keys (words or byte strings) that grows with the corpus. A bounded number of
the most frequent keys are broadcast to the executors. All other keys are resolved with a join, so none are dropped.
"""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohorta.llm.batches import Batches, split_batches, to_utf8_bytes
from cohorta.llm.corpus import materialize
from cohorta.llm.joins import join_salted

# Maps texts to one list of keys per text. Every list must be non-empty.
KeyExtractor = Callable[[list[bytes]], pa.LargeListArray | pa.ListArray]

MAX_FREQUENT_KEYS = 2**19
MAX_FREQUENT_KEY_BYTES = 48
_COUNT_BATCH_BYTES = 2**22


def token_stream(text: bytes) -> bytes:
    """Return the text's words with A-Z lowercased, each followed by a space."""
    return b" ".join([*text.lower().split(), b""])


def count_keys(
    corpus: DataFrame, extract_keys: KeyExtractor, key_type: str
) -> DataFrame:
    """Count occurrences of each ``key``, overall (``n_rows``) and in documents flagged ``learn`` (``n_learnt``)."""

    def count_partition(batches: Batches) -> Batches:
        for batch in batches:
            for is_training in (True, False):
                for chunk in split_batches(
                    [batch.filter(pc.equal(batch["learn"], is_training))],
                    "text",
                    _COUNT_BATCH_BYTES,
                ):
                    keys, counts = pc.value_counts(
                        extract_keys(to_utf8_bytes(chunk["text"])).flatten()
                    ).flatten()
                    yield pa.record_batch(
                        {
                            "key": keys,
                            "n_rows": counts,
                            "n_learnt": pc.multiply(counts, int(is_training)),
                        }
                    )

    partial_counts = corpus.mapInArrow(
        count_partition, f"key {key_type}, n_rows long, n_learnt long"
    )
    return partial_counts.groupBy("key").agg(
        F.sum("n_rows").alias("n_rows"), F.sum("n_learnt").alias("n_learnt")
    )


def sum_per_document(
    corpus: DataFrame,
    extract_keys: KeyExtractor,
    key_table: DataFrame,
    value_cols: Sequence[str],
    max_frequent_keys: int = MAX_FREQUENT_KEYS,
) -> DataFrame:
    """Return each document's ``n_keys`` and the sum of each of ``value_cols`` over its keys.

    ``key_table`` must be materialized and contain every key in the corpus, with its ``n_rows`` and its values as doubles.
    """
    is_frequent = _frequent_key_filter(key_table, max_frequent_keys)
    broadcast_table = corpus.sparkSession.sparkContext.broadcast(
        key_table.filter(is_frequent).select("key", *value_cols).toArrow()
    )

    def sum_frequent_keys(batches: Batches) -> Batches:
        frequent_keys = broadcast_table.value["key"].combine_chunks()
        value_arrays = {
            name: np.append(broadcast_table.value[name].to_numpy(), 0.0)
            for name in value_cols
        }
        for batch in split_batches(batches, "text"):
            key_lists = extract_keys(to_utf8_bytes(batch["text"]))
            keys, offsets = key_lists.flatten(), key_lists.offsets.to_numpy().astype(
                np.int64
            )
            codes, row_indices = _lookup_key_indices(keys, frequent_keys)
            rare_indices = np.flatnonzero((row_indices == len(frequent_keys))[codes])
            sums = {
                name: np.add.reduceat(values[row_indices][codes], offsets[:-1])
                for name, values in value_arrays.items()
            }
            rare_keys = pa.ListArray.from_arrays(
                pa.array(np.searchsorted(rare_indices, offsets), pa.int32()),
                keys.take(rare_indices),
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_keys": np.diff(offsets),
                    **sums,
                    "rare": rare_keys,
                }
            )

    key_type = key_table.schema["key"].dataType.simpleString()
    schema = ", ".join(
        [
            "doc_id long, n_keys long",
            *(f"{name} double" for name in value_cols),
            f"rare array<{key_type}>",
        ]
    )
    partial_sums = materialize(
        corpus.select("doc_id", "text").mapInArrow(sum_frequent_keys, schema),
        "partial-sums",
    )
    broadcast_table.unpersist()

    rare_values = join_salted(
        partial_sums.selectExpr("doc_id", "explode(rare) AS key"),
        key_table.filter(~is_frequent),
        ["key"],
    )
    contributions = partial_sums.drop("rare").unionByName(
        rare_values.selectExpr("doc_id", "0L AS n_keys", *value_cols)
    )
    return contributions.groupBy("doc_id").agg(
        *(F.sum(name).alias(name) for name in ("n_keys", *value_cols))
    )


def _lookup_key_indices(
    keys: pa.Array, known_keys: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return each key's dictionary code, and each code's index in ``known_keys`` (``len(known_keys)`` if missing).

    The hash table is built from the batch's distinct keys, which are far fewer than the known keys.
    """
    encoded = keys.dictionary_encode()
    row_indices = np.full(len(encoded.dictionary) + 1, len(known_keys))
    row_indices[
        pc.index_in(known_keys, encoded.dictionary).fill_null(-1).to_numpy()
    ] = np.arange(len(known_keys))
    return encoded.indices.to_numpy(), row_indices


def _frequent_key_filter(key_table: DataFrame, max_keys: int) -> Column:
    """Build a predicate matching up to ``max_keys`` of the most frequent short keys, using a histogram of counts."""
    is_short = F.octet_length(F.col("key").cast("string")) <= MAX_FREQUENT_KEY_BYTES
    frequency_bin = F.floor(F.log2("n_rows") * 8)
    for cutoff_bin, n_keys in sorted(
        key_table.filter(is_short).groupBy(frequency_bin).count().collect(),
        reverse=True,
    ):
        max_keys -= n_keys
        if max_keys < 0:
            return is_short & (frequency_bin > cutoff_bin)
    return is_short
