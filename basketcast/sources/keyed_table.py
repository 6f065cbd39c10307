"""Merge-on-read upserts on plain Parquet: each batch stores only changed rows, and reads take the latest per key."""

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketcast.sources import files
from basketcast.sources.scratch import materialize
from basketcast.sources.workspace import Workspace

_SNAPSHOT, _CHANGES = "snapshot", "changes"


class _Version(NamedTuple):
    number: int
    kind: str
    batch: str

    @classmethod
    def parse(cls, folder: str) -> "_Version":
        number, kind, batch_id = folder.split("-", 2)
        return cls(int(number), kind, batch_id)

    @property
    def folder(self) -> str:
        return f"{self.number:010d}-{self.kind}-{self.batch}"


class KeyedTable:
    """A table with one row per key, stored as folders named `<version>-<snapshot|changes>-<batch>`.

    Each version is committed with a single rename, so readers never see a partially applied batch.
    The folder names also serve as the log of applied batches. Every `snapshot_every` versions the table
    is compacted into a full snapshot, which bounds the number of versions a reader merges.
    The files of older versions may then be deleted, but not their folders. Concurrent writers are not supported.
    Without `keys`, the table is append-only.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        keys: Sequence[str],
        snapshot_every: int = 50,
    ):
        self._store = Workspace(spark, folder)
        self.keys = list(keys)
        self.snapshot_every = snapshot_every

    def batches(self) -> list[str]:
        """Return the IDs of the applied batches, oldest first."""
        return [version.batch for version in self._versions()]

    def upsert(self, df: DataFrame, batch_id: str) -> None:
        """Insert or replace the rows of `df`, which must have unique keys. Already applied batches are skipped."""
        versions = self._versions()
        if any(version.batch == batch_id for version in versions):
            return
        kind = (
            _CHANGES
            if 0 < len(_versions_since_snapshot(versions)) < self.snapshot_every
            else _SNAPSHOT
        )
        if kind == _SNAPSHOT and versions:
            df = self._newest([*self._load(versions), materialize(df)])
        version_number = versions[-1].number + 1 if versions else 0
        self._store.save(_Version(version_number, kind, batch_id).folder, df)

    def read(self) -> DataFrame:
        """Return the current state of the table. Later upserts do not affect the returned DataFrame."""
        return self._newest(self._load(self._versions()))

    def lookup(self, keys_df: DataFrame, on: Sequence[str] | None = None) -> DataFrame:
        """Return the stored rows that match `keys_df` on the table key, or on the subset of key columns in `on`.

        Each version is filtered before merging, so a small batch avoids shuffling the whole table.
        """
        on = list(on or self.keys)
        return self._newest(
            [
                df.join(keys_df.select(*on), on, "left_semi")
                for df in self._load(self._versions())
            ]
        )

    def _versions(self) -> list[_Version]:
        return [
            _Version.parse(folder)
            for folder in files.list_names(self._store.spark, self._store.root)
        ]

    def _load(self, versions: list[_Version]) -> list[DataFrame]:
        if not versions:
            raise FileNotFoundError(f"nothing has been stored in {self._store.root}")
        return [
            self._store.load(version.folder)
            for version in _versions_since_snapshot(versions)
        ]

    def _newest(self, version_dfs: list[DataFrame]) -> DataFrame:
        snapshot, *deltas = version_dfs
        if not deltas or not self.keys:
            return reduce(DataFrame.unionByName, version_dfs)
        changes = reduce(
            DataFrame.unionByName,
            (df.withColumn("_age", F.lit(-i)) for i, df in enumerate(deltas)),
        )
        unchanged = snapshot.join(changes.select(*self.keys), self.keys, "left_anti")
        if len(deltas) > 1:
            recency_window = Window.partitionBy(*self.keys).orderBy("_age")
            changes = changes.withColumn(
                "_age", F.row_number().over(recency_window)
            ).filter("_age = 1")
        return unchanged.unionByName(changes.drop("_age")).select(*snapshot.columns)


def _versions_since_snapshot(versions: list[_Version]) -> list[_Version]:
    snapshot_indices = (
        i for i, version in enumerate(versions) if version.kind == _SNAPSHOT
    )
    return versions[max(snapshot_indices, default=0) :]
