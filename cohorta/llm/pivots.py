"""Find 64-bit fingerprints within a small Hamming distance, using a table of their distances to 64 pivots.

By the triangle inequality, fingerprints within ``k`` bits differ by at most ``k`` in their distance to every pivot.
Pairs that exceed this bound are pruned, and only the remaining candidates are compared bit by bit.

The table also determines the partitioning. The pivots form 16 groups of four, and the pivots in a group differ only in
one 4-bit *zone*. Fingerprints that match in that zone have the same *profile* for it: the same differences between
their distances to the group's pivots. A close pair has different profiles in at most ``k`` zones. The zones are
therefore split round-robin into ``k + 2`` parts, and for each combination of ``k`` parts left *open* (unconstrained), a
*cell* contains the rows whose profiles match in all other zones. Every close pair shares at least one cell. Oversized
cells are split recursively on their open zones.
"""

from collections.abc import Iterator
from functools import partial
from itertools import combinations, count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from cohorta.llm.batches import Batches, rebatch_by_group
from cohorta.llm.components import spanning_stars
from cohorta.llm.corpus import materialize
from cohorta.llm.joins import broadcast_if_small
from cohorta.runtime import union_all

ZONES, ZONE_BITS = 16, 4
MAX_CELL_ROWS = 1024

# Zone bits flipped in each pivot relative to the first in its group. These masks distinguish all 16 values of a zone.
_PIVOT_FLIP_MASKS = (0b0000, 0b0011, 0b0101, 0b1110)
PIVOTS = np.array(
    [
        xxh64_intdigest(b"pivot", zone) ^ (mask << ZONE_BITS * zone)
        for zone in range(ZONES)
        for mask in _PIVOT_FLIP_MASKS
    ],
    np.uint64,
)


def with_pivot_distances(fingerprints: DataFrame) -> DataFrame:
    """Add ``distances`` (the Hamming distance from ``fingerprint`` to each pivot) and ``profiles`` (one per zone)."""
    distance_exprs = ", ".join(
        f"tinyint(bit_count(fingerprint ^ {pivot}L))" for pivot in PIVOTS.view(np.int64)
    )
    # Distance differences within a pivot group range from -3 to 3, so they can be encoded as base-7 digits.
    profile_exprs = ", ".join(
        " + ".join(
            f"{7**offset} * (distances[{group_start + offset}] - distances[{group_start}])"
            for offset in range(1, 4)
        )
        for group_start in range(0, len(PIVOTS), len(_PIVOT_FLIP_MASKS))
    )
    with_distances = fingerprints.selectExpr(
        "*", f"array({distance_exprs}) AS distances"
    )
    return with_distances.selectExpr("*", f"array({profile_exprs}) AS profiles")


def find_similarity_edges(
    fingerprints: DataFrame, max_distance: int, max_cell_rows: int = MAX_CELL_ROWS
) -> DataFrame:
    """Return edges (``node``, smaller ``parent``) with the same connectivity as all pairs within ``max_distance`` bits.

    ``fingerprints`` must have one ``node`` per distinct ``fingerprint``. Each task emits at most one edge per input
    row instead of every matching pair.
    """
    if not 0 <= max_distance < ZONES:
        raise ValueError(f"max_distance must be from 0 to {ZONES - 1}")
    distance_table = materialize(with_pivot_distances(fingerprints), "pivot-table")
    cells = _partition_into_cells(distance_table, max_distance, max_cell_rows).drop(
        "open", "profiles"
    )
    sorted_cells = cells.repartition("cell").sortWithinPartitions(
        "cell", F.col("distances")[0]
    )
    return sorted_cells.mapInArrow(
        partial(_find_cell_edges, max_distance=max_distance), "node long, parent long"
    )


def _partition_into_cells(
    distance_table: DataFrame, max_distance: int, max_cell_rows: int
) -> DataFrame:
    """Assign rows to cells of at most ``max_cell_rows`` rows, or 16 ** ``max_distance`` if a cell cannot be split."""
    finished = []
    pending = distance_table.selectExpr("*", f"sequence(0, {ZONES - 1}) AS open")
    while True:
        pending = _split_cells(pending, max_distance)
        cell_sizes = (
            pending.filter(F.size("open") > max_distance).groupBy("cell").count()
        )
        oversized_cells = materialize(
            cell_sizes.filter(F.col("count") > max_cell_rows).select("cell"),
            "crowded-cells",
        )
        if not oversized_cells.count():
            return union_all([*finished, pending])
        oversized_cells = broadcast_if_small(oversized_cells)
        finished.append(pending.join(oversized_cells, "cell", "anti"))
        pending = materialize(
            pending.join(oversized_cells, "cell", "semi").drop("cell").distinct(),
            "crowded-rows",
        )


def _split_cells(df: DataFrame, max_distance: int) -> DataFrame:
    """Split each row's ``open`` zones into parts, and replicate it into one cell per combination of parts left open."""
    n_parts = max_distance + 2
    part_masks = ", ".join(
        str(sum(1 << part for part in open_parts))
        for open_parts in combinations(range(n_parts), max_distance)
    )
    closed_profiles = ", ".join(
        f"if(array_contains(open, {zone}), 0, profiles[{zone}])"
        for zone in range(ZONES)
    )
    open_subsets = f"transform(array({part_masks}), choice -> filter(open, (zone, at) -> getbit(choice, at % {n_parts}) = 1))"
    replicated = df.selectExpr("* EXCEPT (open)", f"explode({open_subsets}) AS open")
    return replicated.selectExpr("*", f"xxhash64(open, {closed_profiles}) AS cell")


def _find_cell_edges(batches: Batches, max_distance: int) -> Batches:
    for batch in rebatch_by_group(batches, "cell"):
        pairs = list(_find_close_pairs(batch, max_distance))
        if pairs:
            left, right = batch["node"].to_numpy()[np.concatenate(pairs, axis=1)]
            yield pa.record_batch(
                list(spanning_stars(left, right)), names=["node", "parent"]
            )


def _find_close_pairs(batch: pa.RecordBatch, max_distance: int) -> Iterator[np.ndarray]:
    """Yield close pairs as (2, n) arrays of row indices, sweeping all cells at once along the first pivot distance."""
    cells = batch["cell"].to_numpy()
    fingerprints = batch["fingerprint"].to_numpy().view(np.uint64)
    distances = batch["distances"].flatten().to_numpy().reshape(len(batch), -1)
    left = np.arange(len(batch))
    for offset in count(1):
        left = left[left + offset < len(batch)]
        in_range = distances[left + offset, 0] - distances[left, 0] <= max_distance
        left = left[in_range & (cells[left + offset] == cells[left])]
        if not len(left):
            return
        candidates = left[
            np.abs(distances[left + offset] - distances[left]).max(axis=1)
            <= max_distance
        ]
        matches = candidates[
            np.bitwise_count(
                fingerprints[candidates] ^ fingerprints[candidates + offset]
            )
            <= max_distance
        ]
        yield np.stack([matches, matches + offset])
