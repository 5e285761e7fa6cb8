"""Compute code lengths using context-tree weighting (Willems, Shtarkov and Tjalkens, 1995).

Each byte is encoded as eight binary decisions, each with its own context tree. A node represents the preceding bits of
the current byte and the previous ``d`` bytes, and holds a Krichevsky-Trofimov (KT) estimate. Its weighted probability
is the mean of that estimate and the product over its children, which gives a mixture of all trees up to the full depth.

Both quantities depend only on counts, not on the order of the text. Spark therefore counts n-grams (a byte and its
context) and partitions them by their last two context bytes. Each resulting subtree is weighted within a task. Only the
top two levels, at most 257 * 255 nodes, are collected to the driver.
"""

import math
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohorta.llm.batches import Batches, rebatch_by_group
from cohorta.llm.corpus import materialize, prepare_corpus
from cohorta.llm.key_tables import (
    MAX_FREQUENT_KEYS,
    count_keys,
    sum_per_document,
    token_stream,
)

SUBTREE_DEPTH = 2
MAX_DEPTH = 6

# This byte never occurs in UTF-8. It pads the context at the start of a text and is encoded as the end-of-text marker.
BOUNDARY = b"\xff"


class _TreeLevel(NamedTuple):
    """The nodes at one depth. An id packs the context (most recent byte highest), a 1 bit and the preceding bits."""

    ids: np.ndarray
    zeros: np.ndarray
    ones: np.ndarray
    log_weighted: np.ndarray
    own_share: np.ndarray


def code_lengths(
    documents: DataFrame,
    train_filter: Column,
    depth: int = 4,
    max_frequent_keys: int = MAX_FREQUENT_KEYS,
) -> DataFrame:
    """Compute ``n_bytes``, ``bits``, ``bits_per_byte`` and ``log10_probability`` for each document.

    A text is encoded as its words, with A-Z lowercased and a space after each word, followed by an end-of-text byte.
    Null or empty text has only that byte. The tree is trained on the documents matching ``train_filter`` and is not
    updated during scoring. With no training documents, every byte costs eight bits. A task must hold a whole subtree
    of up to ``256 ** (depth - 1)`` n-grams in memory.

    Rows with a null id are dropped, and duplicate ids keep the lexicographically greatest text. Long texts are not
    split, other columns are ignored, and empty input produces an empty result.
    """
    if not SUBTREE_DEPTH <= depth <= MAX_DEPTH:
        raise ValueError(f"depth must be from {SUBTREE_DEPTH} to {MAX_DEPTH}")
    corpus_df = prepare_corpus(documents, learn=F.coalesce(train_filter, F.lit(False)))
    extract_ngrams = partial(_encode_ngrams, depth=depth)
    counts_df = materialize(
        count_keys(corpus_df, extract_ngrams, "long"), "gram-counts"
    )
    ngram_bits_df = materialize(_bits_per_ngram(counts_df, depth), "code-lengths")
    return sum_per_document(
        corpus_df, extract_ngrams, ngram_bits_df, ["bits"], max_frequent_keys
    ).selectExpr(
        "doc_id",
        "n_keys AS n_bytes",
        "bits",
        "bits / n_keys AS bits_per_byte",
        "-bits * log10(2) AS log10_probability",
    )


def _encode_ngrams(rows: list[bytes], depth: int) -> pa.LargeListArray:
    """Pack each encoded byte into an integer, with its ``depth`` preceding bytes in the lower-order positions."""
    streams = [
        BOUNDARY * depth + token_stream(text) + BOUNDARY + bytes(8) for text in rows
    ]
    views = [
        np.ndarray(len(stream) - depth - 8, "<i8", stream, strides=(1,))
        for stream in streams
    ]
    ngrams = np.concatenate(views)
    ngrams &= 256 ** (depth + 1) - 1
    return pa.LargeListArray.from_arrays(np.cumsum([0, *map(len, views)]), ngrams)


def _bits_per_ngram(counts_df: DataFrame, depth: int) -> DataFrame:
    """Compute each n-gram's code length in two passes: aggregate subtree weights up to the root, then predict."""
    subtree_key = F.expr(
        f"shiftright(key, {8 * (depth - SUBTREE_DEPTH)}) & {256**SUBTREE_DEPTH - 1}"
    ).alias("subtree")
    subtrees_df = (
        counts_df.select("*", subtree_key)
        .repartition("subtree")
        .sortWithinPartitions("subtree")
    )

    def aggregate_subtrees(batches: Batches) -> Batches:
        for batch in rebatch_by_group(batches, "subtree"):
            for bit_index in range(8):
                roots, _, _, _ = _weigh_subtrees(batch, depth, bit_index)
                root_stats = {
                    "zeros": roots.zeros,
                    "ones": roots.ones,
                    "log_weighted": roots.log_weighted,
                }
                yield pa.record_batch({"id": _parent_ids(roots.ids), **root_stats})

    subtree_stats_df = subtrees_df.mapInArrow(
        aggregate_subtrees, "id long, zeros double, ones double, log_weighted double"
    )
    child_totals = (
        subtree_stats_df.groupBy("id").sum("zeros", "ones", "log_weighted").toArrow()
    )
    first_level, _ = _aggregate_level(
        *(column.to_numpy() for column in child_totals.columns)
    )
    root_level, _ = _aggregate_level(
        _parent_ids(first_level.ids),
        first_level.zeros,
        first_level.ones,
        first_level.log_weighted,
    )
    broadcast_levels = counts_df.sparkSession.sparkContext.broadcast(
        [tuple(first_level), tuple(root_level)]
    )

    def predict(batches: Batches) -> Batches:
        for batch in rebatch_by_group(batches, "subtree"):
            bits = np.zeros(len(batch))
            for bit_index in range(8):
                _, node_ids, outcomes, probs = _weigh_subtrees(batch, depth, bit_index)
                for level in map(_TreeLevel._make, broadcast_levels.value):
                    node_ids = _parent_ids(node_ids)
                    probs = _mix_probabilities(
                        level, np.searchsorted(level.ids, node_ids), outcomes, probs
                    )
                bits -= np.log2(probs)
            yield pa.record_batch(
                {"key": batch["key"], "n_rows": batch["n_rows"], "bits": bits}
            )

    return subtrees_df.mapInArrow(predict, "key long, n_rows long, bits double")


def _weigh_subtrees(
    batch: pa.RecordBatch, depth: int, bit_index: int
) -> tuple[_TreeLevel, np.ndarray, np.ndarray, np.ndarray]:
    """For one bit position, return the subtree roots and each n-gram's root id, bit value and bit probability."""
    ngrams = batch["key"].to_numpy()
    train_counts = batch["n_learnt"].to_numpy()
    symbols, contexts = np.divmod(ngrams, 256**depth)
    outcomes = (symbols >> (7 - bit_index)) & 1
    level, node_indices = _aggregate_level(
        contexts << 8 | (256 + symbols) >> (8 - bit_index),
        train_counts * (1 - outcomes),
        train_counts * outcomes,
    )
    probs = _mix_probabilities(level, node_indices, outcomes, deeper=0.0)
    for _ in range(depth - SUBTREE_DEPTH):
        level, parent_indices = _aggregate_level(
            _parent_ids(level.ids), level.zeros, level.ones, level.log_weighted
        )
        node_indices = parent_indices[node_indices]
        probs = _mix_probabilities(level, node_indices, outcomes, probs)
    return level, level.ids[node_indices], outcomes, probs


def _parent_ids(ids: np.ndarray) -> np.ndarray:
    """Return each node's parent id by dropping the oldest context byte."""
    return (ids >> 16 << 8) | (ids & 255)


def _aggregate_level(
    ids: np.ndarray,
    zeros: np.ndarray,
    ones: np.ndarray,
    log_weighted: np.ndarray | None = None,
) -> tuple[_TreeLevel, np.ndarray]:
    """Aggregate child statistics (raw counts for leaves) by node id. Return the level and each input's node index."""
    ids, node_indices = np.unique(ids, return_inverse=True)
    zeros = np.bincount(node_indices, zeros)
    ones = np.bincount(node_indices, ones)
    log_kt = (
        _log_gamma(zeros + 0.5)
        + _log_gamma(ones + 0.5)
        - _log_gamma(zeros + ones + 1)
        - math.log(math.pi)
    )
    if log_weighted is None:
        return _TreeLevel(ids, zeros, ones, log_kt, np.ones(len(ids))), node_indices
    log_total = np.logaddexp(log_kt, np.bincount(node_indices, log_weighted))
    return (
        _TreeLevel(
            ids, zeros, ones, log_total - math.log(2), np.exp(log_kt - log_total)
        ),
        node_indices,
    )


def _mix_probabilities(
    level: _TreeLevel,
    node_indices: np.ndarray,
    outcomes: np.ndarray,
    deeper: np.ndarray | float,
) -> np.ndarray:
    """Mix the node's KT estimate for each outcome with the deeper levels' probability, using posterior weights."""
    zeros = level.zeros[node_indices]
    ones = level.ones[node_indices]
    weight = level.own_share[node_indices]
    return (
        weight * (np.where(outcomes, ones, zeros) + 0.5) / (zeros + ones + 1)
        + (1 - weight) * deeper
    )


def _log_gamma(values: np.ndarray) -> np.ndarray:
    distinct = np.unique(values)
    return np.array([math.lgamma(value) for value in distinct.tolist()])[
        np.searchsorted(distinct, values)
    ]
