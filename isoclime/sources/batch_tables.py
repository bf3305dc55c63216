"""Parquet tables written in numbered batches, for restartable loads and streams.

Each batch is a `batch=N` folder that is visible to readers only once committed. Writes are
idempotent, so a retried load or micro-batch neither loses nor duplicates rows. Write cost depends
on the batch size, not the table size. A table with a `part` column is partitioned by it, so that
readers can prune partitions.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    IntegerType,
    LongType,
    StructField,
    StructType,
)

from isoclime.operators.grouping import latest_per_key
from isoclime.session import create_small_dataframe
from isoclime.sources.folders import Folder

BATCHES_PER_SNAPSHOT = 32
PART = "part"


def write_parts(rows: DataFrame, path: str) -> None:
    """Write Parquet partitioned by `part`. Rebalancing writes one file per small partition and splits large ones."""
    rows.hint("rebalance", PART).write.partitionBy(PART).parquet(path)


def partition_filter(rows: DataFrame, part: Column) -> Column:
    """Build a filter for the partitions of `rows`. `part` must have low cardinality, such as months or buckets."""
    return F.col(PART).isin(
        [value for (value,) in rows.select(part).distinct().collect()]
    )


class AppendTable:
    """An append-only table written in batches."""

    def __init__(self, folder: Folder, schema: StructType | str):
        self.folder = folder
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema

    def batches(self, after: int = -1) -> list[int]:
        """Return the committed batch ids greater than `after`, in ascending order."""
        return [
            batch_id
            for batch_id in self._numbers()
            if batch_id > after and self.has(batch_id)
        ]

    def last_batch(self) -> int:
        """Return the latest committed batch id, or -1 if there is none."""
        return next(filter(self.has, reversed(self._numbers())), -1)

    def has(self, batch: int) -> bool:
        return self._folder_of(batch).finished()

    def next_batch(self) -> int:
        return self.last_batch() + 1

    def append(self, rows: DataFrame, batch: int) -> None:
        rows = rows.to(self.schema)
        self._folder_of(batch).ensure(
            partial(write_parts, rows) if PART in rows.columns else rows.write.parquet
        )

    def read(self) -> DataFrame:
        return self.read_batches(self.batches()).drop("batch")

    def read_batches(self, batch_ids: Sequence[int]) -> DataFrame:
        """Read the given batches, including the `batch` partition column."""
        spark = self.folder.spark
        schema = StructType([*self.schema, StructField("batch", LongType())])
        if not batch_ids:
            return create_small_dataframe(spark, [], schema)
        paths = [self._folder_of(batch_id).path for batch_id in batch_ids]
        return (
            spark.read.schema(schema)
            .option("basePath", self.folder.path)
            .parquet(*paths)
        )

    def _numbers(self) -> list[int]:
        return sorted(
            int(name.removeprefix("batch="))
            for name in self.folder.names()
            if name.startswith("batch=")
        )

    def _folder_of(self, batch: int) -> Folder:
        return self.folder / f"batch={batch}"


class KeyedTable:
    """A merge-on-read table with one row per key that supports upserts and deletes.

    Batches store only their changes. Readers keep the latest row per key, ordered by the `sequence`
    columns, if any, and then by batch id. Deletes are stored as tombstones, so a late-arriving older
    change cannot restore a deleted row. Periodic snapshots bound the number of batches that a reader
    has to merge. If `part`, an integer expression over the keys, is given, key lookups merge only
    the matching partitions.
    """

    def __init__(
        self,
        folder: Folder,
        schema: StructType | str,
        keys: Sequence[str],
        sequence: Sequence[str] = (),
        part: Column | None = None,
    ):
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.keys = list(keys)
        self.sequence = list(sequence)
        storage_schema = StructType(
            [*self.schema, StructField("deleted", BooleanType())]
        )
        self._part = part
        if part is not None:
            storage_schema.add(PART, IntegerType())
        self.changes = AppendTable(folder / "changes", storage_schema)
        self.snapshots = AppendTable(folder / "snapshots", storage_schema)

    def upsert(self, changes: DataFrame, batch: int | None = None) -> None:
        """Upsert `changes`, which must have at most one row per key. Rows with `deleted` true delete their key."""
        batch = self.changes.next_batch() if batch is None else batch
        if "deleted" not in changes.columns:
            changes = changes.withColumn("deleted", F.lit(False))
        self.changes.append(
            changes if self._part is None else changes.withColumn(PART, self._part),
            batch,
        )
        _, change_batches = self._current_batches()
        if len(change_batches) >= BATCHES_PER_SNAPSHOT:
            self.snapshots.append(self._latest(), change_batches[-1])

    def read(self, matching: DataFrame | None = None) -> DataFrame:
        """Return the current rows, optionally semi-joined to `matching` on its key columns."""
        return (
            self._latest(matching).filter(~F.col("deleted")).select(*self.schema.names)
        )

    def _current_batches(self) -> tuple[list[int], list[int]]:
        """Return the ids of the latest snapshot, if any, and of the change batches written after it."""
        snapshot_id = self.snapshots.last_batch()
        return [snapshot_id] if snapshot_id >= 0 else [], self.changes.batches(
            after=snapshot_id
        )

    def _latest(self, matching: DataFrame | None = None) -> DataFrame:
        snapshot_batches, change_batches = self._current_batches()
        rows = self.changes.read_batches(change_batches)
        if snapshot_batches:
            rows = rows.unionByName(self.snapshots.read_batches(snapshot_batches))
        if matching is not None:
            rows = (
                rows
                if self._part is None
                else rows.filter(partition_filter(matching, self._part))
            )
            rows = rows.join(matching, matching.columns, "left_semi")
        if len(snapshot_batches) + len(change_batches) <= 1:
            return rows
        return latest_per_key(rows, self.keys, [*self.sequence, "batch"])
