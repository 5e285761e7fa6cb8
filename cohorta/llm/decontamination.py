"""Detect benchmark passages in training text using a positional inverted index, implemented in pure Spark SQL.

A *window* is a sequence of consecutive words from a benchmark item. The search takes the postings of the window's
rarest word, subtracts that word's offset, and intersects them with the postings of the second rarest word. The few
remaining candidates are verified against the postings of the other words. The join key includes the document and
position, so frequent words do not cause skew.
"""

from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohorta.functions import sql
from cohorta.llm.corpus import materialize, prepare_corpus
from cohorta.llm.joins import broadcast_if_small, semi_join_ids

# ASCII letters and digits, plus all non-ASCII characters. Java matches this three times faster than a list of ranges.
_WORD_PATTERN = r"[\p{Alnum}\P{ASCII}]+"
# Sentinel term appended after each document's last word. Its position is the document's word count.
_END_TOKEN = ""
_BLOCK_WORDS = 64


@dataclass(frozen=True)
class PositionalIndex:
    """A materialized postings table of ``term``, ``doc_id`` and ``position`` (zero-based word index)."""

    postings: DataFrame

    def lengths(self) -> DataFrame:
        """Return the word count (``n_words``) of every indexed document."""
        return self.postings.filter(F.col("term") == _END_TOKEN).selectExpr(
            "doc_id", "bigint(position) AS n_words"
        )

    def of_terms(self, terms: DataFrame) -> DataFrame:
        """Return the postings whose term appears in the ``term`` column of ``terms``."""
        return self.postings.join(
            broadcast_if_small(terms.select("term").distinct()), "term", "semi"
        )


def build_index(
    documents: DataFrame, vocabulary: DataFrame | None = None
) -> PositionalIndex:
    """Build a positional index of each document's words, lowercasing A-Z only. A null text has no words.

    If ``vocabulary`` (with a ``term`` column) is given, only its postings are stored, since a search for those terms
    reads no others.
    """
    words = F.concat(_extract_words("text"), F.array(F.lit(_END_TOKEN)))
    postings = prepare_corpus(documents).select(
        "doc_id", F.posexplode(words).alias("position", "word")
    )
    index = PositionalIndex(
        postings.selectExpr(
            sql.evaluate_once(term=_ascii_lower("word")), "doc_id", "position"
        )
    )
    if vocabulary is not None:
        end_token = documents.sparkSession.range(1, numPartitions=1).select(
            F.lit(_END_TOKEN).alias("term")
        )
        index = PositionalIndex(
            index.of_terms(vocabulary.select("term").union(end_token))
        )
    return PositionalIndex(materialize(index.postings, "postings"))


def tokenize_benchmark(benchmark: DataFrame) -> DataFrame:
    """Return one row per item word: ``item_id``, ``offset``, ``term``, the item's ``n_terms`` and an ``item`` key.

    Items with a null id or no words are dropped. Distinct texts that share an id are searched separately.
    """
    items = (
        benchmark.filter("item_id IS NOT NULL")
        .select("item_id", F.col("text").cast("string"))
        .distinct()
    )
    tokenized = items.select(
        "item_id",
        F.xxhash64("item_id", "text").alias("item"),
        _extract_words("text").alias("words"),
    )
    terms = tokenized.selectExpr(
        "item",
        "item_id",
        "size(words) AS n_terms",
        "posexplode(words) AS (offset, word)",
    )
    return materialize(
        terms.withColumn("term", F.expr(_ascii_lower("word"))).drop("word"),
        "item-terms",
    )


def search(
    index: PositionalIndex, terms: DataFrame, window_words: int = 10, slop: int = 0
) -> DataFrame:
    """Find all occurrences of every window of the items in ``terms``. An item shorter than a window counts as one.

    Each row has ``doc_id``, ``item_id``, the window's ``item_offset`` and ``length``, its ``start`` in the document,
    and an ``exact`` flag for phrase matches. Other rows are proximity matches: relative to the window's rarest word
    (the first one on ties), every word is within ``slop`` positions of its expected position.
    """
    if window_words < 1 or slop < 0:
        raise ValueError("window_words must be at least 1, and slop at least 0")
    probes = materialize(_select_probes(index, terms, window_words), "probes")
    rarest_terms = broadcast_if_small(
        probes.select("probe", "term", "offset", "next_term", "next_offset")
    )
    initial_candidates = index.postings.join(rarest_terms, "term").selectExpr(
        "probe",
        "doc_id",
        "position - offset AS origin",
        "next_term AS term",
        "next_offset AS offset",
    )
    next_term_postings = index.of_terms(probes.selectExpr("next_term AS term"))
    candidates = _join_postings(
        initial_candidates, next_term_postings, slop, "semi"
    ).select("probe", "doc_id", "origin")
    candidates = materialize(candidates, "candidates")

    expected_terms = (
        candidates.join(
            broadcast_if_small(
                probes.select("probe", "item", "first", "last", "length")
            ),
            "probe",
        )
        .withColumn("offset", F.explode(F.expr("sequence(first, last + length - 1)")))
        .join(
            broadcast_if_small(terms.select("item", "item_id", "offset", "term")),
            ["item", "offset"],
        )
    )
    matched_offsets = (
        _join_postings(
            expected_terms, semi_join_ids(index.postings, candidates), slop, "inner"
        )
        .groupBy("doc_id", "probe", "item_id", "origin", "first", "last", "length")
        .agg(
            F.collect_set("offset").alias("near"),
            F.collect_set(F.expr("if(position = origin + offset, offset, NULL)")).alias(
                "in_place"
            ),
        )
    )

    def covers_window(offsets_col: str) -> str:
        return f"size(filter({offsets_col}, at -> at >= item_offset AND at < item_offset + length)) = length"

    windows = matched_offsets.withColumn(
        "item_offset", F.explode(F.sequence("first", "last"))
    ).filter(covers_window("near"))
    return windows.selectExpr(
        "doc_id",
        "item_id",
        "item_offset",
        "length",
        "origin + item_offset AS start",
        f"{covers_window('in_place')} AS exact",
    )


def detect_contamination(
    documents: DataFrame, benchmark: DataFrame, window_words: int = 10, slop: int = 2
) -> DataFrame:
    """Return ``n_words``, ``n_hit``, ``contaminated``, ``item_ids`` and ``near_item_ids`` for each document.

    ``n_hit`` counts the words covered by an exact window match, and ``item_ids`` lists the items of those windows.
    ``near_item_ids`` lists the items with only proximity matches, which do not mark a document as contaminated. A null
    text has no words, and an empty benchmark produces no hits.

    Rows with a null id are dropped, and duplicate ids keep the maximum text. Long texts are not truncated, extra
    columns are ignored, and empty input returns no rows.
    """
    terms = tokenize_benchmark(benchmark)
    index = build_index(documents, terms)
    matches = search(index, terms, window_words, slop).withColumn(
        "stop", F.expr("if(exact, start + length, NULL)")
    )
    preceding_rows = (
        Window.partitionBy("doc_id")
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    document_hits = (
        matches.withColumn("reached", F.max("stop").over(preceding_rows))
        .groupBy("doc_id")
        .agg(
            F.expr("sum(greatest(stop - greatest(start, reached), 0))").alias("n_hit"),
            F.expr("collect_set(if(exact, item_id, NULL))").alias("exact_ids"),
            F.collect_set("item_id").alias("all_ids"),
        )
    )
    return (
        index.lengths()
        .join(document_hits, "doc_id", "left")
        .selectExpr(
            "doc_id",
            "n_words",
            "coalesce(n_hit, 0) AS n_hit",
            "coalesce(n_hit > 0, false) AS contaminated",
            "coalesce(sort_array(exact_ids), array()) AS item_ids",
            "coalesce(sort_array(array_except(all_ids, exact_ids)), array()) AS near_item_ids",
        )
    )


def _extract_words(text_col: str) -> Column:
    return F.regexp_extract_all(text_col, F.lit(_WORD_PATTERN), 0)


def _ascii_lower(word_col: str) -> str:
    """Build SQL that lowercases A-Z only. ``lower`` also changes non-ASCII letters, and ``translate`` is slow."""
    return f"""CASE
        WHEN octet_length({word_col}) = length({word_col}) THEN lower({word_col})
        WHEN {word_col} RLIKE '[A-Z]' THEN translate({word_col}, '{ascii_uppercase}', '{ascii_lowercase}')
        ELSE {word_col} END"""


def _select_probes(
    index: PositionalIndex, terms: DataFrame, window_words: int
) -> DataFrame:
    """Build probes: the two rarest words of the windows starting at item offsets ``first`` through ``last``.

    Adjacent windows usually have the same two rarest words and share a probe. Windows containing a word that is
    missing from the corpus get no probe.
    """
    frequencies = index.of_terms(terms).groupBy("term").count()
    term_counts = terms.join(frequencies, "term", "left").withColumn(
        "length", F.least("n_terms", F.lit(window_words))
    )
    window = (
        Window.partitionBy("item").orderBy("offset").rowsBetween(0, window_words - 1)
    )
    term_struct = F.struct(
        F.coalesce("count", F.lit(0)).alias("count"), "offset", "term"
    )
    return (
        term_counts.withColumn(
            "rarest",
            F.slice(F.sort_array(F.collect_list(term_struct).over(window)), 1, 2),
        )
        .filter("offset + length <= n_terms AND rarest[0].count > 0")
        .groupBy("item", "length", "rarest")
        .agg(F.min("offset").alias("first"), F.max("offset").alias("last"))
        .selectExpr(
            "xxhash64(item, first) AS probe",
            "item",
            "first",
            "last",
            "length",
            "rarest[0].term AS term",
            "rarest[0].offset AS offset",
            "element_at(rarest, -1).term AS next_term",
            "element_at(rarest, -1).offset AS next_offset",
        )
    )


def _join_postings(
    expected_terms: DataFrame, postings: DataFrame, slop: int, how: str
) -> DataFrame:
    """Join the terms expected at ``origin + offset`` to their postings within ``slop`` positions.

    The join key includes a position block, which avoids a quadratic join when a word repeats throughout a long document.
    """
    min_block, max_block = (
        f"greatest(origin + offset + {shift}, 0) div {_BLOCK_WORDS}"
        for shift in (-slop, slop)
    )
    expected_by_block = expected_terms.selectExpr(
        "*", f"explode(sequence({min_block}, {max_block})) AS block"
    )
    aliased_postings = postings.selectExpr(
        "doc_id AS stored_id", "term AS stored_term", "position"
    )
    same_block = f"doc_id = stored_id AND term = stored_term AND block = position div {_BLOCK_WORDS}"
    return expected_by_block.join(
        aliased_postings,
        F.expr(f"{same_block} AND abs(position - origin - offset) <= {slop}"),
        how,
    )
