"""Reading and writing Arrow batches inside tasks, in portions of bounded size."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Batches = Iterator[pa.RecordBatch]

MAX_BATCH_BYTES = 2**21


def split_batches(
    batches: Batches, column: str, max_bytes: int = MAX_BATCH_BYTES
) -> Batches:
    """The same rows, cut so that ``column`` holds less than ``max_bytes`` before each portion's last row."""
    for batch in filter(len, batches):
        lengths = (
            pc.binary_length(batch[column]).fill_null(0).to_numpy().astype(np.int64)
        )
        portion = (np.cumsum(lengths) - lengths) // max_bytes
        for start, end in pairwise([*run_starts(portion), len(batch)]):
            yield batch.slice(start, end - start)


def rebatch_by_group(batches: Batches, key: str) -> Batches:
    """Rows that arrive sorted by the number ``key``, cut so that no group is split between two batches."""
    held: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        keys = batch[key].to_numpy()
        last_group = int(np.searchsorted(keys, keys[-1]))
        if last_group or (held and held[-1][key][-1].as_py() != keys[0]):
            yield pa.concat_batches([*held, batch.slice(0, last_group)])
            held = []
        held.append(batch.slice(last_group))
    if held:
        yield pa.concat_batches(held)


def run_starts(values: np.ndarray) -> np.ndarray:
    """The positions at which a run of equal values starts."""
    differs = np.ones(len(values), bool)
    differs[1:] = values[1:] != values[:-1]
    return np.flatnonzero(differs)


def to_utf8_bytes(column: pa.Array) -> list[bytes]:
    """A column of texts as UTF-8 bytes."""
    return column.cast(pa.large_binary()).to_pylist()


def flat_map_rows(
    rows: DataFrame,
    function: Callable[..., Iterable[Sequence[Any]]],
    ddl: str,
    sized_by: str,
) -> DataFrame:
    """The rows that ``function`` yields for each row's values. ``sized_by`` names the column that makes rows large."""
    struct = StructType.fromDDL(ddl)
    schema = to_arrow_schema(struct)

    def task(batches: Batches) -> Batches:
        for batch in split_batches(batches, sized_by):
            made = [
                row
                for values in zip(*batch.to_pydict().values())
                for row in function(*values)
            ]
            if made:
                yield pa.record_batch(
                    [list(column) for column in zip(*made)], schema=schema
                )

    return rows.mapInArrow(task, struct)
