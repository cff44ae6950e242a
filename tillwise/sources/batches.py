"""Parquet tables written in numbered batches, for restartable jobs.

Each batch has its own directory and is committed only once Spark writes its success marker. An interrupted
write leaves the previous state readable, and rewriting a committed batch is a no-op. Assumes a single writer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillwise.operators.joins import filter_by_keys
from tillwise.runtime import create_local_df
from tillwise.sources import files

MAX_PENDING_BATCHES = 16


class AppendOnlyTable:
    """An append-only table made up of all committed batches."""

    def __init__(
        self, spark: SparkSession, path: str, schema: str | StructType
    ) -> None:
        self._spark = spark
        self._path = path
        self._schema = schema

    def finished(self) -> list[int]:
        """List the committed batch numbers in ascending order."""
        return sorted(
            int(name.removeprefix("batch="))
            for name in files.list_completed_subdirs(self._spark, self._path)
        )

    def path(self, batch: int) -> str:
        """Return the directory of the given batch."""
        return f"{self._path}/batch={batch}"

    def append(self, df: DataFrame, batch: int) -> None:
        """Write ``df`` as the given batch, unless that batch is already committed."""
        if not files.is_write_complete(self._spark, self.path(batch)):
            files.overwrite_writer(df).parquet(self.path(batch))

    def read(self, batches: Sequence[int] | None = None) -> DataFrame:
        """Read the given batches, or all committed batches by default."""
        return self.read_numbered(self.finished() if batches is None else batches).drop(
            "batch"
        )

    def read_numbered(self, batches: Sequence[int]) -> DataFrame:
        """Read the given batches with their number in a ``batch`` column."""
        if not batches:
            return create_local_df(self._spark, [], self._schema).withColumn(
                "batch", F.lit(0)
            )
        reader = self._spark.read.schema(self._schema).option("basePath", self._path)
        return reader.parquet(*map(self.path, batches))


class KeyedTable:
    """A merge-on-read table with one current row per non-null key.

    An upsert writes only the changed rows. Once more than ``max_pending`` change batches accumulate, they
    are compacted into a new snapshot to keep reads cheap.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | StructType,
        keys: Sequence[str] = ("customer_id",),
        max_pending: int = MAX_PENDING_BATCHES,
    ) -> None:
        self._snapshots = AppendOnlyTable(spark, f"{path}/snapshots", schema)
        self._changes = AppendOnlyTable(spark, f"{path}/changes", schema)
        self._keys = list(keys)
        self._max_pending = max_pending

    def last_batch(self) -> int:
        """Return the batch number of the latest committed upsert, or -1 if there is none."""
        return max([-1, *self._snapshots.finished(), *self._changes.finished()])

    def upsert(self, df: DataFrame, batch: int) -> None:
        """Upsert ``df``, which must have unique keys. Batches that were already applied are skipped."""
        if batch <= self.last_batch():
            return
        snapshot, pending = self._current_batches()
        if not snapshot:
            self._snapshots.append(df, batch)
            return
        self._changes.append(df, batch)
        if len(pending) >= self._max_pending:
            self._snapshots.append(self.read(), batch)

    def read(self) -> DataFrame:
        """Return the current rows. While the pending changes are small, only the changed rows are shuffled."""
        snapshot, pending = self._current_batches()
        snapshot_df = self._snapshots.read(snapshot)
        if not pending:
            return snapshot_df
        changes_df = self._changes.read_numbered(pending)
        return self._latest(changes_df).unionByName(
            snapshot_df.join(changes_df, self._keys, "left_anti")
        )

    def read_matching(self, keys_df: DataFrame, key: str = "customer_id") -> DataFrame:
        """Return the current rows whose ``key`` is in ``keys_df``, which must be stored or materialized.

        Rows are filtered at scan time, so a small batch shuffles only matching rows regardless of pending changes.
        """
        snapshot, pending = self._current_batches()
        versions = self._snapshots.read_numbered(snapshot).unionByName(
            self._changes.read_numbered(pending)
        )
        return self._latest(filter_by_keys(versions, keys_df, key))

    def superseded(self) -> list[str]:
        """List the directories that new readers no longer need. Deleting them is left to the table's owner."""
        snapshots = self._snapshots.finished()
        compacted = [
            batch
            for batch in self._changes.finished()
            if batch <= max(snapshots, default=-1)
        ]
        return [
            *map(self._snapshots.path, snapshots[:-1]),
            *map(self._changes.path, compacted),
        ]

    def _latest(self, versions: DataFrame) -> DataFrame:
        version_rank = F.row_number().over(
            Window.partitionBy(*self._keys).orderBy(F.desc("batch"))
        )
        return (
            versions.withColumn("_age", version_rank)
            .filter("_age = 1")
            .drop("_age", "batch")
        )

    def _current_batches(self) -> tuple[list[int], list[int]]:
        snapshot = self._snapshots.finished()[-1:]
        return snapshot, [
            batch
            for batch in self._changes.finished()
            if batch > max(snapshot, default=-1)
        ]
