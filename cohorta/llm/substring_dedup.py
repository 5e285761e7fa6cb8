"""Word-level substring deduplication using seed-and-extend.

1. *Seed.* Winnowing selects an anchor for every window of ``min_words`` words, so identical windows share an anchor.
2. *Join.* Each occurrence of an anchor is paired only with that anchor's first occurrence in the corpus.
3. *Extend.* The two texts are compared word by word in both directions from the seed. Matches of at least
   ``min_words`` words are kept.
4. *Reseed.* A window that differs from the first occurrence may still match a later one. These few windows use their
   own 128-bit digest as the anchor and are joined in the same way. They need no further extension.

Texts are compared in blocks with a margin on each side, so row size doesn't grow with document length or with the
number of duplicates.
"""

from bisect import bisect_left
from collections.abc import Iterator
from functools import partial
from itertools import zip_longest

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from cohorta.llm.batches import Batches, flat_map_rows, split_batches, to_utf8_bytes
from cohorta.llm.corpus import (
    WORD_PATTERN,
    materialize,
    materialize_result,
    prepare_corpus,
)
from cohorta.llm.joins import (
    left_join_details,
    broadcast_if_small,
    join_salted,
    semi_join_ids,
)
from cohorta.llm.winnowing import winnow

BLOCK_WORDS = 256


def find_repeats(
    documents: DataFrame, min_words: int = 50, seed_words: int = 20
) -> DataFrame:
    """Find passages of at least ``min_words`` words that also appear in a document with a smaller id.

    Each row has ``doc_id``, the word range from ``start`` to ``stop`` (exclusive), and the ``source_id`` and
    ``source_start`` of the earlier occurrence. Together the rows cover every repeated window. A passage ends where the
    texts diverge or where the source changes. Repeats within a single document are ignored. ``seed_words`` affects
    performance but not which words are covered.
    """
    return _find_corpus_repeats(prepare_corpus(documents), min_words, seed_words)


def remove_repeats(
    documents: DataFrame, min_words: int = 50, seed_words: int = 20
) -> DataFrame:
    """Remove repeated passages and return ``n_words``, ``n_removed`` and the remaining ``text`` for each document.

    The remaining words are joined with single spaces. Repeats are detected on the original input, not on the text left
    after removal, so the document with the smallest id keeps the passage. Null and blank texts have no words.

    Rows with a null id are dropped, and for duplicate ids the lexicographically greatest text is used. Long texts are
    not truncated, other columns are ignored, and empty input returns no rows.
    """
    corpus = prepare_corpus(documents)

    def collect_spans() -> DataFrame:
        repeats = _find_corpus_repeats(corpus, min_words, seed_words)
        return repeats.groupBy("doc_id").agg(
            F.collect_list(F.array("start", "stop")).alias("spans")
        )

    spans = materialize_result(corpus.sparkSession, collect_spans, "repeats")
    texts = left_join_details(corpus, spans).selectExpr(
        "doc_id", "binary(text) AS text", "spans"
    )
    return flat_map_rows(
        texts,
        _remove_word_spans,
        "doc_id long, n_words long, n_removed long, text string",
        sized_by="text",
    )


def _find_corpus_repeats(
    corpus: DataFrame, min_words: int, seed_words: int
) -> DataFrame:
    if min(min_words, seed_words) < 1:
        raise ValueError("min_words and seed_words must be at least 1")
    spark = corpus.sparkSession
    seed_words = min(seed_words, min_words)
    diagonals = materialize_result(
        spark,
        partial(_group_seeds_by_diagonal, corpus, seed_words, min_words),
        "diagonals",
    )
    extended = materialize_result(
        spark, partial(_extend_matches, corpus, diagonals, min_words), "extensions"
    )

    unmatched_windows = extended.filter("anchor IS NOT NULL").select(
        "doc_id", "anchor", "start", "stop"
    )
    reseeded = _with_first_occurrence(unmatched_windows).drop("anchor")
    matches = extended.filter("anchor IS NULL").drop("anchor").unionByName(reseeded)
    return _merge_overlapping_matches(matches.filter("source_id < doc_id"))


def _extract_anchors(batches: Batches, seed_words: int, min_words: int) -> Batches:
    """Yield each anchor with its seed's ``start``. It covers the windows at ``start - before`` to ``start - after``."""
    for batch in split_batches(batches, "text"):
        doc_anchors = [
            winnow(
                np.fromiter(map(xxh3_64_intdigest, text.split()), np.uint64),
                seed_words,
                min_words,
            )
            for text in to_utf8_bytes(batch["text"])
        ]
        hashes, positions, first, stop = map(np.concatenate, zip(*doc_anchors))
        yield pa.record_batch(
            {
                "doc_id": np.repeat(
                    batch["doc_id"].to_numpy(),
                    [len(anchors.hashes) for anchors in doc_anchors],
                ),
                "anchor": hashes.view(np.int64),
                "start": pa.array(positions, pa.int32()),
                "before": pa.array(positions - first, pa.int16()),
                "after": pa.array(positions - stop + 1, pa.int16()),
            }
        )


def _with_first_occurrence(occurrences: DataFrame) -> DataFrame:
    """For anchors found in multiple documents, return every occurrence but the first, with the first one's position."""
    first_occurrences = occurrences.groupBy("anchor").agg(
        F.min("doc_id").alias("source_id"),
        F.min_by("start", "doc_id").alias("source_start"),
        F.max("doc_id").alias("last_id"),
        F.count("*").alias("n_rows"),
    )
    shared_anchors = materialize(
        first_occurrences.filter("source_id < last_id").drop("last_id"),
        "shared-anchors",
    )
    paired = join_salted(occurrences, shared_anchors, ["anchor"]).drop("n_rows")
    return paired.filter("doc_id > source_id OR start != source_start")


def _group_seeds_by_diagonal(
    corpus: DataFrame, seed_words: int, min_words: int
) -> DataFrame:
    """Group ``seeds`` by block pair and ``shift``, and compute the word range that their windows cover."""
    find_anchors = partial(_extract_anchors, seed_words=seed_words, min_words=min_words)
    anchors = corpus.mapInArrow(
        find_anchors, "doc_id long, anchor long, start int, before short, after short"
    )
    seeds = _with_first_occurrence(materialize(anchors, "anchors"))
    return seeds.groupBy(
        "doc_id",
        "source_id",
        F.expr(f"start div {BLOCK_WORDS}").alias("block"),
        F.expr(f"source_start div {BLOCK_WORDS}").alias("source_block"),
        F.expr("source_start - start").alias("shift"),
    ).agg(
        F.expr("min(start - before)").alias("start"),
        F.expr(f"max(start - after) + {min_words}").alias("stop"),
        F.expr("collect_list(array(start, start - before, start - after))").alias(
            "seeds"
        ),
    )


def _extend_matches(
    corpus: DataFrame, diagonals: DataFrame, min_words: int
) -> DataFrame:
    """Return the extended matches (null ``anchor``) and the unmatched windows (their digest as ``anchor``)."""
    blocks = _extract_seed_blocks(corpus, diagonals, margin=min_words)

    def with_excerpt(
        df: DataFrame, output_col: str, doc_id: str, block: str, stop: str
    ) -> DataFrame:
        lookup = blocks.withColumnsRenamed({"doc_id": doc_id, "block": block})
        prefix_expr = f"substring_index(words, ' ', int({stop} - {block} * {BLOCK_WORDS} + {min_words}))"
        joined = join_salted(df, lookup, [doc_id, block])
        return joined.selectExpr(
            *df.columns,
            f"binary(substring_index({prefix_expr}, ' ', start - stop)) AS {output_col}",
        )

    doc_excerpts = with_excerpt(diagonals, "excerpt", "doc_id", "block", "stop")
    excerpt_pairs = with_excerpt(
        doc_excerpts, "source_excerpt", "source_id", "source_block", "stop + shift"
    )
    return flat_map_rows(
        excerpt_pairs.select(
            "doc_id",
            "source_id",
            "start",
            "shift",
            "seeds",
            "excerpt",
            "source_excerpt",
        ),
        partial(_extend_seeds, min_words=min_words),
        "doc_id long, start int, stop int, source_id long, source_start int, anchor binary",
        sized_by="excerpt",
    )


def _extract_seed_blocks(
    corpus: DataFrame, diagonals: DataFrame, margin: int
) -> DataFrame:
    """Return the blocks containing a seed, plus ``margin`` words on each side. Texts are padded with empty words."""
    block_keys_expr = "inline(array(struct(doc_id, block), named_struct('doc_id', source_id, 'block', source_block)))"
    block_keys = (
        diagonals.selectExpr(block_keys_expr)
        .groupBy("doc_id", "block")
        .agg(F.count("*").alias("n_rows"))
    )
    block_keys = materialize(block_keys, "needed-blocks")
    padding = F.array_repeat(F.lit(""), margin)
    padded = F.concat(
        padding, F.regexp_extract_all("text", F.lit(WORD_PATTERN), 0), padding
    )
    words_expr = f"array_join(slice(padded, int(block * {BLOCK_WORDS} + 1), {BLOCK_WORDS + 2 * margin}), ' ')"
    block_ids_expr = f"sequence(0L, (size(padded) - {2 * margin}) div {BLOCK_WORDS})"
    blocks = (
        semi_join_ids(corpus, block_keys)
        .select("doc_id", padded.alias("padded"))
        .selectExpr(
            "doc_id",
            f"inline(transform({block_ids_expr}, block -> struct(block, {words_expr} AS words)))",
        )
    )
    return materialize(
        blocks.join(broadcast_if_small(block_keys), ["doc_id", "block"]), "blocks"
    )


def _extend_seeds(
    doc_id: int,
    source_id: int,
    start: int,
    shift: int,
    seeds: list[list[int]],
    excerpt: bytes,
    source_excerpt: bytes,
    min_words: int,
) -> Iterator[tuple]:
    """Extend each seed of one diagonal to the nearest mismatch on either side."""
    words = excerpt.split(b" ")
    pairs = enumerate(zip_longest(words, source_excerpt.split(b" ")), start)
    mismatches = [
        start - 1,
        *(pos for pos, (word, source_word) in pairs if word != source_word),
        start + len(words),
    ]
    matches = set()
    for seed, first_window, last_window in seeds:
        mismatch_idx = bisect_left(mismatches, seed)
        left = mismatches[mismatch_idx - 1] + 1
        right = mismatches[mismatch_idx]
        if right - left >= min_words:
            matches.add((left, right))
        for window in range(first_window, last_window + 1):
            if not left <= window <= right - min_words:
                digest = xxh3_128_digest(
                    b" ".join(words[window - start : window - start + min_words])
                )
                yield doc_id, window, window + min_words, None, None, digest
    for left, right in matches:
        yield doc_id, left, right, source_id, left + shift, None


def _merge_overlapping_matches(matches: DataFrame) -> DataFrame:
    """Merge overlapping matches on the same diagonal, such as those from adjacent blocks."""
    diagonal_window = Window.partitionBy("doc_id", "source_id", "shift").orderBy(
        "start", "stop"
    )
    prev_max_stop = F.max("stop").over(
        diagonal_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        matches.repartition("doc_id")
        .withColumn("shift", F.col("source_start") - F.col("start"))
        .withColumn(
            "opens",
            F.when(
                prev_max_stop.isNull() | (prev_max_stop < F.col("start")),
                F.col("start"),
            ),
        )
        .withColumn("start", F.max("opens").over(diagonal_window))
        .groupBy("doc_id", "source_id", "shift", "start")
        .agg(F.max("stop").alias("stop"))
        .selectExpr(
            "doc_id", "start", "stop", "source_id", "start + shift AS source_start"
        )
    )


def _remove_word_spans(
    doc_id: int, text: bytes, spans: list[list[int]] | None
) -> Iterator[tuple[int, int, int, str]]:
    words, kept_words, cursor = text.split(), [], 0
    for start, stop in sorted(spans or ()):
        kept_words += words[cursor:start]
        cursor = max(cursor, stop)
    kept_words += words[cursor:]
    yield doc_id, len(words), len(words) - len(kept_words), b" ".join(
        kept_words
    ).decode(errors="replace")
