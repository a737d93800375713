"""A versioned Parquet table with atomic commits for incremental jobs.

Each commit writes the affected partitions to a new version folder and then publishes a small
manifest that maps each partition to its version. Readers use the latest manifest, so a job that
fails mid-write leaves the table unchanged, and a write can safely read the rows it replaces.
Concurrent writers are not supported.
"""

import json
from collections.abc import Iterable, Sequence
from dataclasses import asdict, dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from skillpanel.errors import InputError
from skillpanel.sources import files
from skillpanel.sources.tables import write_with_periods

_UNPARTITIONED_KEY = ""


@dataclass(frozen=True)
class _Manifest:
    version: int = 0
    schema: dict | None = None
    # Partition folder name -> the version that stores it, or None if it was loaded with no rows.
    homes: dict[str, int | None] = field(default_factory=dict)
    # All applied string batch IDs, but only the latest integer ID: streaming IDs are monotonic.
    batches: list[str | int] = field(default_factory=list)
    notes: dict = field(default_factory=dict)

    def has_applied(self, batch: str | int | None) -> bool:
        if isinstance(batch, int):
            return any(
                isinstance(applied, int) and applied >= batch
                for applied in self.batches
            )
        return batch in self.batches

    def batches_with(self, batch: str | int | None) -> list[str | int]:
        if isinstance(batch, int):
            return [
                *(applied for applied in self.batches if isinstance(applied, str)),
                batch,
            ]
        return self.batches if batch is None else [*self.batches, batch]


class VersionedTable:
    """The table ``name`` in ``folder``, overwritten in full or by its first partition column.

    That column is a year or a month, so its cardinality is low.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        name: str,
        partition_by: Sequence[str] = (),
    ):
        self._spark = spark
        self._path = files.join(folder, name)
        self._partition_by = list(partition_by)
        self._latest: _Manifest | None = None

    def exists(self) -> bool:
        """Return whether any version has been committed."""
        return self._manifest().version > 0

    def create(self, schema: StructType) -> "VersionedTable":
        """Create an empty table if none exists, so it can be read before the first write."""
        if not self.exists():
            self._commit(_Manifest(1, schema.jsonValue()))
        return self

    def partitions(self) -> set[int]:
        """Return the values of all loaded partitions, including empty ones."""
        return {int(name.partition("=")[2]) for name in self._manifest().homes}

    def notes(self) -> dict:
        """Return the custom metadata accumulated across commits."""
        return self._manifest().notes

    def read(self, partitions: Iterable[int] | None = None) -> DataFrame:
        """Read the committed rows, optionally restricted to the given partitions."""
        manifest = self._manifest()
        if manifest.schema is None:
            raise InputError(f"missing table {self._path}")
        schema = StructType.fromJson(manifest.schema)
        paths_by_folder: dict[str, list[str]] = {}
        for name in manifest.homes if partitions is None else self._names(partitions):
            if version := manifest.homes.get(name):
                folder = self._folder(version)
                paths_by_folder.setdefault(folder, []).append(files.join(folder, name))
        if not paths_by_folder:
            return self._spark.createDataFrame([], schema).limit(0)
        version_dfs = [
            self._spark.read.schema(schema).option("basePath", folder).parquet(*paths)
            for folder, paths in paths_by_folder.items()
        ]
        return reduce(DataFrame.unionByName, version_dfs).selectExpr(*schema.names)

    def stage(self, df: DataFrame) -> str:
        """Write the next version's data files, overwriting any left by an uncommitted write."""
        folder = self._folder(self._manifest().version + 1)
        if self._partition_by:
            df = df.hint("rebalance", *self._partition_by)
        writer = df.write.option("partitionOverwriteMode", "static")
        writer.parquet(folder, mode="overwrite", partitionBy=self._partition_by)
        return folder

    def replace(
        self,
        df: DataFrame,
        partitions: Iterable[int] = (),
        batch: str | int | None = None,
        notes: dict | None = None,
    ) -> None:
        """Overwrite the partitions present in ``df`` and truncate any other listed ``partitions``.

        Passing a ``batch`` ID makes the write idempotent: a batch that was already applied is
        skipped. The metadata in ``notes`` is committed atomically with the data.
        """
        current = self._manifest()
        if current.has_applied(batch):
            return
        folder = self.stage(df)
        version = current.version + 1
        written_partitions = [_UNPARTITIONED_KEY]
        if self._partition_by:
            written_partitions = files.list_names(self._spark, folder, "*=*")
        truncated = dict.fromkeys(self._names(partitions))
        partition_versions = (
            current.homes | truncated | dict.fromkeys(written_partitions, version)
        )
        batches = current.batches_with(batch)
        notes = current.notes | (notes or {})
        self._commit(
            _Manifest(
                version, df.schema.jsonValue(), partition_versions, batches, notes
            )
        )

    def upsert(self, changes: DataFrame, keys: Sequence[str], batch: str | int) -> None:
        """Upsert ``changes``, replacing existing rows that match on ``keys``."""
        incoming_df, periods = self._received(changes)
        unchanged_df = self.read(periods).join(incoming_df, list(keys), "left_anti")
        self.replace(incoming_df.unionByName(unchanged_df), batch=batch)

    def add(self, deltas: DataFrame, keys: Sequence[str], batch: str | int) -> None:
        """Add the non-key columns of ``deltas`` to the stored totals for the same ``keys``."""
        incoming_df, periods = self._received(deltas)
        sums = [F.sum(name).alias(name) for name in deltas.drop(*keys).columns]
        self.replace(
            incoming_df.unionByName(self.read(periods)).groupBy(*keys).agg(*sums),
            batch=batch,
        )

    def superseded_folders(self) -> list[str]:
        """List version folders with no live data, which a retention policy may delete."""
        manifest = self._manifest()
        unreferenced_versions = set(range(1, manifest.version)) - set(
            manifest.homes.values()
        )
        folders = map(self._folder, sorted(unreferenced_versions))
        return [folder for folder in folders if files.exists(self._spark, folder)]

    def _received(self, changes: DataFrame) -> tuple[DataFrame, list[int]]:
        """Materialize changes in a folder reused by each batch; return them and their periods."""
        path = files.join(self._path, "incoming")
        periods = write_with_periods(changes, path, self._partition_by[0])
        return self._spark.read.schema(changes.schema).parquet(path), periods

    def _names(self, partitions: Iterable[int]) -> list[str]:
        return [f"{self._partition_by[0]}={value}" for value in partitions]

    def _folder(self, version: int) -> str:
        return files.join(self._path, f"v{version:010d}")

    def _manifest_path(self, version: int) -> str:
        return files.join(self._path, "manifests", f"{version:010d}.json")

    def _commit(self, manifest: _Manifest) -> None:
        path = self._manifest_path(manifest.version)
        files.publish_text(self._spark, path, json.dumps(asdict(manifest)))

    def _manifest(self) -> _Manifest:
        """Return the latest manifest, listing the folder once and then probing for newer ones."""
        if self._latest is None:
            names = files.list_names(
                self._spark, files.join(self._path, "manifests"), "*.json"
            )
            self._latest = _Manifest(
                int(names[-1].removesuffix(".json")) - 1 if names else 0
            )
        while files.exists(
            self._spark, path := self._manifest_path(self._latest.version + 1)
        ):
            self._latest = _Manifest(**json.loads(files.read_text(self._spark, path)))
        return self._latest
