"""Exact deduplication: group by a 128-bit content hash, then compare bytes within each group."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohorta.llm.corpus import materialize, prepare_corpus
from cohorta.llm.joins import broadcast_if_small, join_lookup

# Matches any whitespace run except a single space, which is already normalised.
_IRREGULAR_WHITESPACE_PATTERN = r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+"


def normalise_whitespace(text_col: str) -> Column:
    """Collapse each run of ASCII whitespace in a text column to a single space."""
    return F.regexp_replace(text_col, _IRREGULAR_WHITESPACE_PATTERN, " ")


def find_exact_duplicates(documents: DataFrame, hash_bytes: int = 16) -> DataFrame:
    """Return each document's ``keep_id``, ``group_size``, ``kept`` and the ``text_sha256`` of its normalised text.

    The document with the smallest id in each duplicate group is kept. Null and empty texts are equal to each other but
    not to whitespace-only text. The content hash is the first ``hash_bytes`` bytes of the digest. Only texts with a
    shared hash are re-read and compared, so a collision costs time but never merges different texts. Duplicates are
    pre-aggregated before each shuffle, regardless of group size.

    Rows with a null id are dropped, and duplicate ids keep the maximum text. Long texts are not truncated, extra
    columns are ignored, and empty input returns no rows.
    """
    corpus = prepare_corpus(documents)
    digests = materialize(
        corpus.select(
            "doc_id", F.unhex(F.sha2(normalise_whitespace("text"), 256)).alias("digest")
        ),
        "digests",
    )
    hashes = digests.select(
        "doc_id", F.substring("digest", 1, hash_bytes).alias("hash")
    )
    duplicate_hashes = materialize(
        hashes.groupBy("hash").agg(F.count("*").alias("n_rows")).filter("n_rows > 1"),
        "shared-hashes",
    )
    candidates = materialize(
        join_lookup(hashes, duplicate_hashes, ["hash"]).drop("n_rows"), "suspects"
    )

    candidate_docs = corpus.join(broadcast_if_small(candidates), "doc_id")
    contents = materialize(
        candidate_docs.select(
            "doc_id", "hash", normalise_whitespace("text").cast("binary").alias("bytes")
        ),
        "contents",
    )
    groups = contents.groupBy("hash", "bytes").agg(
        F.min("doc_id").alias("keep_id"), F.count("*").alias("n_rows")
    )
    group_members = join_lookup(
        contents, materialize(groups, "equal-texts"), ["hash", "bytes"]
    )

    return digests.join(
        group_members.select("doc_id", "keep_id", "n_rows"), "doc_id", "left"
    ).selectExpr(
        "doc_id",
        "coalesce(keep_id, doc_id) AS keep_id",
        "coalesce(n_rows, 1L) AS group_size",
        "coalesce(keep_id = doc_id, true) AS kept",
        "lower(hex(digest)) AS text_sha256",
    )
