"""Incrementally updated Parquet tables. Updates are atomic and idempotent."""

import json
from collections import deque
from collections.abc import Callable, Iterable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cohorta.errors import ResultNotFoundError
from cohorta.folders import HadoopPath
from cohorta.functions import sql
from cohorta.operators.ranking import latest_per_key
from cohorta.runtime import cached, create_small_df, write_table
from cohorta.sources.versions import Version, Versions

_MANIFEST = "_MANIFEST"


class _Manifest(NamedTuple):
    """A table's bucket count and a mapping from each populated bucket directory to the version that contains it."""

    buckets: int
    holders: Mapping[str, str]


class UpsertTable:
    """A table that keeps the latest row per ``key``, as ordered by ``ordering_columns``.

    Merges are idempotent and order-independent. Rows are hash-partitioned by key into ``buckets``, a count that is
    fixed by the first merge and defaults to one per core. A merge rewrites the affected buckets into a new version,
    whose manifest records the current location of every bucket (copy-on-write). Reads are therefore plain scans.

    Buckets written by this instance are deleted ``retention_merges`` merges after they are superseded, which gives
    readers time to finish. Data from earlier runs is never deleted; ``replaced`` lists it for a retention job.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        key: Sequence[str],
        ordering_columns: Sequence[str],
        buckets: int | None = None,
        retention_merges: int = 8,
    ) -> None:
        self._spark = spark
        self._path = path
        self._versions = Versions(spark, path)
        self._schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._key = key
        self._recency = ordering_columns
        self._buckets = buckets or spark.sparkContext.defaultParallelism
        self._written: dict[str, set[str]] = {}
        self._readable: deque[_Manifest] = deque(maxlen=retention_merges + 1)

    def exists(self) -> bool:
        """Return whether any merge has been committed."""
        return self._versions.latest() is not None

    def merge(self, df: DataFrame) -> None:
        """Upsert ``df``: insert new keys and update existing keys with more recent rows. Missing columns are null."""
        manifest = self._manifest()
        bucket_expr = f"int(pmod(xxhash64({', '.join(map(sql.column, self._key))}), {manifest.buckets})) AS bucket"
        updates_df = latest_per_key(
            df.to(self._schema), self._key, self._recency
        ).selectExpr("*", bucket_expr)
        if not manifest.holders:
            self._write(updates_df, manifest)
            return
        with cached(updates_df):
            affected_buckets = [
                f"bucket={bucket_id}"
                for (bucket_id,) in updates_df.select("bucket").distinct().collect()
            ]
            self._write(
                updates_df.unionByName(
                    self._scan(manifest, affected_buckets).selectExpr("*", bucket_expr)
                ),
                manifest,
            )

    def read(self) -> DataFrame:
        """Read the table as of the last committed merge."""
        manifest = self._manifest()
        return self._scan(manifest, manifest.holders)

    def replaced(self) -> list[str]:
        """Return the paths of older committed versions that the current manifest no longer references."""
        older_versions = list(self._versions.complete())[1:]
        referenced_versions = set(self._manifest().holders.values())
        return [
            version.path
            for version in older_versions
            if version.name not in referenced_versions
        ]

    def _manifest(self) -> _Manifest:
        latest_version = self._versions.latest()
        if latest_version is None:
            return _Manifest(self._buckets, {})
        return _Manifest(
            **json.loads(HadoopPath(self._spark, latest_version.path).read(_MANIFEST))
        )

    def _scan(self, manifest: _Manifest, buckets: Iterable[str]) -> DataFrame:
        paths = [
            f"{self._path}/{manifest.holders[name]}/{name}"
            for name in buckets
            if name in manifest.holders
        ]
        if not paths:
            return create_small_df(self._spark, [], self._schema)
        return (
            self._spark.read.schema(self._schema)
            .option("recursiveFileLookup", True)
            .parquet(*paths)
        )

    def _write(self, df: DataFrame, base_manifest: _Manifest) -> None:
        merged_df = latest_per_key(
            df.repartitionById(base_manifest.buckets, "bucket"),
            ["bucket", *self._key],
            self._recency,
        )
        with self._versions.write("merge") as version:
            merged_df.write.parquet(version.path, partitionBy="bucket")
            version_dir = HadoopPath(self._spark, version.path)
            written_buckets = {
                name for name in version_dir.names() if name.startswith("bucket=")
            }
            new_manifest = base_manifest._replace(
                holders={
                    **base_manifest.holders,
                    **dict.fromkeys(written_buckets, version.name),
                }
            )
            version_dir.write(_MANIFEST, json.dumps(new_manifest._asdict()))
        self._readable.append(new_manifest)
        self._expire()
        self._written[version.name] = written_buckets

    def _expire(self) -> None:
        for version, buckets in list(self._written.items()):
            retained_buckets = {
                name
                for name in buckets
                if any(
                    manifest.holders.get(name) == version for manifest in self._readable
                )
            }
            if retained_buckets:
                self._written[version] = retained_buckets
                for name in buckets - retained_buckets:
                    HadoopPath(self._spark, f"{self._path}/{version}/{name}").remove()
            else:
                del self._written[version]
                HadoopPath(self._spark, f"{self._path}/{version}").remove()


def _versions_since_snapshot(versions: Versions) -> list[Version]:
    """Return the latest snapshot and all committed versions after it, newest first."""
    active_versions = []
    for version in versions.complete():
        active_versions.append(version)
        if version.kind == "snapshot":
            break
    return active_versions


class IncrementalTable:
    """A table loaded in units, such as files or deliveries, with one ledger row per ``unit_column`` value.

    Reloading a unit replaces its ledger row and all of its data rows, leaving other units unchanged. Each load writes
    only the incoming data. Once there are more than ``compact_after`` loads, the table is compacted into a snapshot
    and earlier versions are no longer read.
    """

    def __init__(
        self, spark: SparkSession, path: str, unit_column: str, compact_after: int = 32
    ) -> None:
        self._spark = spark
        self._path = path
        self._versions = Versions(spark, path)
        self._unit = unit_column
        self._compact_after = compact_after

    def load(
        self, ledger_df: DataFrame, select_rows: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Atomically commit the ledger and the rows that ``select_rows`` returns for the stored ledger."""
        self._store("load", ledger_df, select_rows)
        if len(self._loads()) > self._compact_after:
            self._store("snapshot", self.ledger(), lambda _: self.read())

    def ledger(self) -> DataFrame:
        """Return the latest ledger entry for each unit."""
        return self._last_loads(self._loads()).drop("load_no")

    def read(self) -> DataFrame:
        """Return the rows from the latest load of each unit."""
        loads = self._loads()
        df = self._spark.read.parquet(*(f"{load.path}/rows" for load in loads))
        if len(loads) > 1:
            df = df.join(
                self._last_loads(loads), [self._unit, "load_no"], "left_semi"
            ).select(*df.columns)
        return df.drop("load_no")

    def _store(
        self,
        kind: str,
        ledger_df: DataFrame,
        select_rows: Callable[[DataFrame], DataFrame],
    ) -> None:
        with self._versions.write(kind) as version:
            load_no_expr = f"{version.number} AS load_no"
            stored_ledger_df = write_table(
                ledger_df.selectExpr("*", load_no_expr), f"{version.path}/ledger"
            )
            select_rows(stored_ledger_df).selectExpr("*", load_no_expr).write.parquet(
                f"{version.path}/rows"
            )

    def _loads(self) -> list[Version]:
        if loads := _versions_since_snapshot(self._versions):
            return loads
        raise ResultNotFoundError(f"nothing has been loaded into {self._path}")

    def _last_loads(self, loads: Sequence[Version]) -> DataFrame:
        ledger_df = self._spark.read.parquet(*(f"{load.path}/ledger" for load in loads))
        return (
            latest_per_key(ledger_df, [self._unit], ["load_no"])
            if len(loads) > 1
            else ledger_df
        )
