"""Near-duplicate detection with SimHash (Charikar, 2002): texts that share most shingles get similar fingerprints."""

from collections.abc import Iterator
from itertools import islice, repeat

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from cohorta.llm.batches import flat_map_rows
from cohorta.llm.components import connected_components
from cohorta.llm.corpus import materialize, prepare_corpus
from cohorta.llm.joins import join_lookup
from cohorta.llm.pivots import MAX_CELL_ROWS, find_similarity_edges

SHINGLE_SEED = 42


def compute_fingerprints(documents: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Compute each document's 64-bit ``fingerprint``, setting the bits set in over half of its shingles' XXH64 hashes.

    ASCII letters are lowercased and repeated shingles count every time. A text shorter than ``shingle_words`` is a
    single shingle. Null, empty and blank texts have fingerprint zero.
    """
    if shingle_words < 1:
        raise ValueError("shingle_words must be at least 1")

    def compute_simhash(doc_id: int, text: bytes) -> Iterator[tuple[int, int]]:
        words = text.lower().split()
        shingles = map(
            b" ".join,
            zip(
                *(islice(words, i, None) for i in range(min(shingle_words, len(words))))
            ),
        )
        hashes = np.fromiter(
            map(xxh64_intdigest, shingles, repeat(SHINGLE_SEED)), np.uint64
        )
        bit_counts = (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.int32)
        )
        yield doc_id, np.packbits(bit_counts > len(hashes) // 2).view(np.int64).item()

    texts = prepare_corpus(documents).selectExpr("doc_id", "binary(text) AS text")
    return flat_map_rows(
        texts, compute_simhash, "doc_id long, fingerprint long", sized_by="text"
    )


def find_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    max_cell_rows: int = MAX_CELL_ROWS,
) -> DataFrame:
    """Return each document's ``fingerprint`` and ``component_id``, the smallest id in its connected component.

    Documents are connected if the Hamming distance between their fingerprints is at most ``max_distance``.
    ``max_cell_rows`` limits the number of fingerprints in one search and never causes an edge to be missed.
    Fingerprints are deduplicated before the search, so any number of exact duplicates costs a single row. Texts with
    no words all have fingerprint zero and therefore share a component.

    Rows with a null id are dropped, and for duplicate ids the lexicographically greatest text is used. Long texts are
    not truncated, other columns are ignored, and empty input returns no rows.
    """
    fingerprints = materialize(
        compute_fingerprints(documents, shingle_words), "fingerprints"
    )
    nodes = fingerprints.groupBy("fingerprint").agg(
        F.min("doc_id").alias("node"), F.count("*").alias("n_rows")
    )
    nodes = materialize(nodes, "distinct-fingerprints")
    roots = connected_components(
        find_similarity_edges(nodes.drop("n_rows"), max_distance, max_cell_rows)
    )
    components = nodes.join(roots, "node", "left").selectExpr(
        "fingerprint", "n_rows", "coalesce(parent, node) AS component_id"
    )
    members = join_lookup(
        fingerprints, materialize(components, "components"), ["fingerprint"]
    )
    return members.select("doc_id", "fingerprint", "component_id")
