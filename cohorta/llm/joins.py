"""Join helpers that broadcast based on measured table size and salt skewed keys.

Each helper runs a small job on its lookup table to choose a join strategy, so that table should be materialized. The
strategy never affects the result.
"""

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BROADCAST_BYTES = 16 * 2**20
ROWS_PER_SALT = 1_000
MAX_SALTS = 2**14
MAX_SALTED_KEYS = 10_000


def fits_broadcast(table: DataFrame) -> bool:
    """Return whether a table has only scalar columns and fits in ``BROADCAST_BYTES`` in Spark's row format."""
    if any("<" in dtype for _, dtype in table.dtypes):
        return False
    length_exprs = [
        f"coalesce(octet_length({name}), 0)"
        for name, dtype in table.dtypes
        if dtype in ("string", "binary")
    ]
    row_bytes = " + ".join([f"{8 * (len(table.columns) + 1)}L", *length_exprs])
    return (table.selectExpr(f"sum({row_bytes})").first()[0] or 0) <= BROADCAST_BYTES


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Add a broadcast hint if the table is small enough. Joining a larger table shuffles both sides."""
    return F.broadcast(table) if fits_broadcast(table) else table


def join_lookup(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], spread_by: str = "doc_id"
) -> DataFrame:
    """Use a broadcast join if ``lookup`` is small enough, otherwise fall back to ``join_salted``."""
    if fits_broadcast(lookup):
        return df.join(F.broadcast(lookup), list(keys))
    return join_salted(df, lookup, keys, spread_by)


def join_salted(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], spread_by: str = "doc_id"
) -> DataFrame:
    """Inner join ``df`` to ``lookup``, salting skewed keys.

    ``lookup`` must have one row per key, with that key's row count in ``df`` as ``n_rows``. Rows with a skewed key are
    salted by a hash of ``spread_by``, and the matching lookup row is replicated once per salt.
    """
    salt_count = _salt_count_expr(lookup, f"xxhash64({', '.join(keys)})")
    salted_df = df.selectExpr("*", f"pmod(xxhash64({spread_by}), {salt_count}) AS salt")
    replicated_lookup = lookup.selectExpr(
        "*", f"explode(sequence(0L, {salt_count} - 1)) AS salt"
    )
    return salted_df.join(replicated_lookup, [*keys, "salt"]).drop("salt")


def _salt_count_expr(lookup: DataFrame, key_hash: str) -> str:
    """Build a SQL expression for a key's salt count: a power of two for the most skewed keys, otherwise 1.

    The hashes of those keys are inlined as literals. A skewed key beyond the limit accounts for less than
    ``1 / MAX_SALTED_KEYS`` of the rows.
    """
    skewed_keys = lookup.filter(f"n_rows > {ROWS_PER_SALT}").selectExpr(
        key_hash, "n_rows"
    )
    hashes_by_salt_count = defaultdict(list)
    for hash_value, n_rows in (
        skewed_keys.orderBy(F.desc("n_rows")).limit(MAX_SALTED_KEYS).collect()
    ):
        hashes_by_salt_count[
            min(2 ** (n_rows // ROWS_PER_SALT).bit_length(), MAX_SALTS)
        ].append(f"{hash_value}L")
    cases = " ".join(
        f"WHEN {key_hash} IN ({', '.join(hashes)}) THEN {salt_count}"
        for salt_count, hashes in hashes_by_salt_count.items()
    )
    return f"CASE {cases} ELSE 1 END" if cases else "1"


def left_join_details(documents: DataFrame, details: DataFrame) -> DataFrame:
    """Left join ``documents`` to ``details``, which has at most one arbitrarily large row per document.

    If the ids in ``details`` can be broadcast, only the matching documents are shuffled.
    """
    ids = details.select("doc_id")
    if not fits_broadcast(ids):
        return documents.join(details, "doc_id", "left")
    matched, unmatched = (
        documents.join(F.broadcast(ids), "doc_id", how) for how in ("semi", "anti")
    )
    return matched.join(details, "doc_id").unionByName(
        unmatched, allowMissingColumns=True
    )


def semi_join_ids(df: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the rows whose ``doc_id`` is in ``ids``, with their columns unchanged."""
    included_ids = broadcast_if_small(ids.selectExpr("doc_id AS wanted_id"))
    return df.join(included_ids, df["doc_id"] == included_ids["wanted_id"], "semi")


def anti_join_ids(df: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the rows whose ``doc_id`` is not in ``ids``, with their columns unchanged."""
    excluded_ids = broadcast_if_small(ids.selectExpr("doc_id AS unwanted_id"))
    return df.join(excluded_ids, df["doc_id"] == excluded_ids["unwanted_id"], "anti")
