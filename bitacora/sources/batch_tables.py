"""Incremental Parquet tables with atomic batch commits.

Each batch is written to its own folder and committed by marking that folder as finished. An interrupted write
therefore leaves the previous state readable. Only one job may write to a table at a time.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from bitacora import storage

# Rewriting a table of this size costs no more than the job's startup overhead.
SMALL_TABLE_BYTES = 16 << 20
MAX_CHANGE_SETS = 64


def _number(name: str) -> int:
    return int(name.partition("-")[0])


class _BatchFolders:
    """Base class for a table stored as committed batch folders."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path)

    def _finished(self) -> list[str]:
        return storage.finished_children(self.spark, self.path)

    def _is_finished(self, name: str) -> bool:
        return (
            storage.read_finished_metadata(self.spark, storage.join(self.path, name))
            is not None
        )

    def batch_count(self) -> int:
        """Return the number of committed batches, including old ones whose folders have been removed."""
        committed = self._finished()
        return _number(committed[-1]) + 1 if committed else 0

    def _write(self, df: DataFrame, name: str) -> None:
        folder = storage.join(self.path, name)
        storage.archive_existing_output(self.spark, folder)
        df.write.parquet(folder)
        storage.mark_finished(self.spark, folder, schema=df.schema.toDDL())

    def _read(self, names: Sequence[str]) -> DataFrame:
        if not names:
            raise FileNotFoundError(f"{self.path} holds no finished batch")
        folders = [storage.join(self.path, name) for name in names]
        return self.spark.read.schema(
            storage.read_finished_metadata(self.spark, folders[-1])["schema"]
        ).parquet(*folders)


class AppendTable(_BatchFolders):
    """An append-only table that commits each numbered batch exactly once."""

    def has(self, batch_no: int) -> bool:
        """Return whether batch ``batch_no`` has been committed."""
        return self._is_finished(f"{batch_no:010d}")

    def append(self, batch: DataFrame, batch_no: int) -> DataFrame:
        """Append the batch unless ``batch_no`` is already committed, and return the stored batch."""
        if not self.has(batch_no):
            self._write(batch, f"{batch_no:010d}")
        return self.read([batch_no])

    def read(self, batch_numbers: Sequence[int] | None = None) -> DataFrame:
        """Read the given committed batches, or all of them by default."""
        return self._read(
            self._finished()
            if batch_numbers is None
            else [f"{batch_no:010d}" for batch_no in batch_numbers]
        )


class MergeTable(_BatchFolders):
    """A merge-on-read table with one row per key, updated by batch upserts.

    ``merge`` reduces rows to one per key and preserves their columns. It must be associative, commutative
    and idempotent, like keeping the latest record per key. Batches can then be safely replayed
    or applied out of order.

    To avoid rewriting a large table for a small batch, the batch is stored as a change set, which
    readers merge with the latest full snapshot. The table is compacted into a new snapshot once the changes reach
    half the snapshot's size or ``MAX_CHANGE_SETS`` folders, and on every upsert while it is below ``small_bytes``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        merge: Callable[[DataFrame], DataFrame],
        small_bytes: int | None = None,
    ):
        super().__init__(spark, path)
        self.merge = merge
        self.small_bytes = SMALL_TABLE_BYTES if small_bytes is None else small_bytes
        self._live: list[str] = []

    def _is_out_of_date(self) -> bool:
        last_folder = self._live[-1]
        next_folders = (
            f"{_number(last_folder) + 1:010d}-{kind}" for kind in ("full", "changes")
        )
        return not self._is_finished(last_folder) or any(
            map(self._is_finished, next_folders)
        )

    def _finished(self) -> list[str]:
        """Return the latest snapshot and later change sets. The listing is cached until another writer changes it."""
        if not self._live or self._is_out_of_date():
            committed = super()._finished()
            snapshot_index = max(
                (
                    index
                    for index, name in enumerate(committed)
                    if name.endswith("-full")
                ),
                default=0,
            )
            self._live = committed[snapshot_index:]
        return self._live

    def _rewrite_is_due(self, live_folders: list[str]) -> bool:
        snapshot_size, *change_sizes = (
            storage.size_in_bytes(self.spark, storage.join(self.path, name))
            for name in live_folders
        )
        return (
            snapshot_size < self.small_bytes
            or len(change_sizes) >= MAX_CHANGE_SETS
            or 2 * sum(change_sizes) >= snapshot_size
        )

    def upsert(self, batch: DataFrame) -> None:
        """Atomically merge a batch into the table."""
        live_folders = self._finished()
        if not live_folders:
            df, kind = batch, "full"
        elif self._rewrite_is_due(live_folders):
            df = batch.unionByName(self._read(live_folders))
            kind = "full"
        else:
            df, kind = batch, "changes"
        name = f"{self.batch_count():010d}-{kind}"
        self._write(self.merge(df), name)
        self._live = [name] if kind == "full" else [*live_folders, name]

    def read(self) -> DataFrame:
        """Return the current row for each key."""
        live_folders = self._finished()
        return (
            self.merge(self._read(live_folders))
            if len(live_folders) > 1
            else self._read(live_folders)
        )

    def superseded(self) -> list[str]:
        """Return the folders that new readers no longer need, for retention cleanup."""
        committed = storage.finished_children(self.spark, self.path)
        live_folders = set(self._finished())
        return [
            storage.join(self.path, name)
            for name in committed
            if name not in live_folders
        ]
