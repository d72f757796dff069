"""Read and write large numbers of small files on a mounted file system directly from Spark tasks.

Without its native library, Hadoop spawns a ``chmod`` process for every file and folder it creates there, and the Spark
driver commits, lists and plans the files one by one. With one output per site and sheet, that overhead far exceeds the
cost of the data itself. Folders follow Spark's partition naming, so its readers discover them as partitions.
"""

import glob
import os
import sys
import tempfile
import uuid
from collections.abc import Iterator, Sequence
from itertools import groupby
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, lit

from bitacora.functions.text import null_to_empty
from bitacora.operators.salting import hint_sort_merge, spread

cloudpickle.register_pickle_by_value(sys.modules[__name__])

BYTES_PER_BATCH = 16 << 20
# The printable characters that Spark escapes as %XX in partition folder names.
_FOLDER_ESCAPES = {
    ord(character): f"%{ord(character):02X}" for character in "\"#%'*/:=?[\\]^{"
}


def partition_folder(column: str, value: str) -> str:
    """Return Spark's partition folder name for a column value."""
    return (
        f"{column}={value.translate(_FOLDER_ESCAPES) or '__HIVE_DEFAULT_PARTITION__'}"
    )


def _iter_partition_buffers(batch: pa.RecordBatch) -> Iterator[tuple[tuple, pa.Buffer]]:
    """Group consecutive rows by all but the last column, yielding each key and the last column's concatenated bytes."""
    if not batch.num_rows:
        return
    *keys, lines = batch.columns
    is_group_start = np.arange(batch.num_rows) == 0
    for key in keys:
        is_group_start[1:] |= pc.not_equal(key[1:], key[:-1]).to_numpy(
            zero_copy_only=False
        )
    starts = np.flatnonzero(is_group_start)
    groups = pa.LargeListArray.from_arrays(np.append(starts, batch.num_rows), lines)
    texts = pc.binary_join(groups, pa.scalar(b"", lines.type))
    yield from zip(
        zip(*(key.take(starts).to_pylist() for key in keys)),
        (text.as_buffer() for text in texts),
    )


def write_lines(lines: DataFrame, folder: str, partition_by: Sequence[str]) -> None:
    """Create ``folder`` with one file of ``line`` values per partition, whose rows must be contiguous in one task.

    Each file is renamed into place once complete. A retried task uses the same name, so no lines are duplicated.
    """
    write_id = uuid.uuid4()

    def write_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get()
        temp_path = Path(temp_dir, str(task.taskAttemptId()))
        buffers = (item for batch in batches for item in _iter_partition_buffers(batch))
        for partition_values, group in groupby(buffers, lambda item: item[0]):
            with temp_path.open("wb") as file:
                file.writelines(text for _, text in group)
            partition_dir = Path(folder)
            # Create one level at a time, so a task that outlives a failed write cannot recreate the output folder.
            for name in map(partition_folder, partition_by, partition_values):
                partition_dir /= name
                partition_dir.mkdir(exist_ok=True)
            temp_path.replace(
                partition_dir / f"part-{task.partitionId():05d}-{write_id}.txt"
            )
        yield from ()

    encoded = lines.select(
        *partition_by,
        concat(null_to_empty("line"), lit("\n")).cast("binary").alias("line"),
    )
    os.makedirs(folder)
    with tempfile.TemporaryDirectory(
        prefix="_drafts-", dir=folder, ignore_cleanup_errors=True
    ) as temp_dir:
        encoded.mapInArrow(write_batches, "nothing boolean").collect()
    Path(folder, "_SUCCESS").touch()


def read_blocks(outputs: DataFrame, folder: str, keys: Sequence[str]) -> DataFrame:
    """Return the keys, ``block`` and ``text`` of each output file. ``outputs`` must have the keys and ``folders``."""
    arrow_schema = pa.schema(
        dict.fromkeys(keys, pa.string()) | {"block": pa.int64(), "text": pa.binary()}
    )

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, batch_bytes = [], 0
        for output in (row for batch in batches for row in batch.to_pylist()):
            partition_dir = Path(
                folder, *map(partition_folder, keys, output.pop("folders"))
            )
            for name in glob.iglob("block=*/[!_]*", root_dir=partition_dir):
                block = int(os.path.dirname(name).removeprefix("block="))
                files.append(
                    output
                    | {"block": block, "text": (partition_dir / name).read_bytes()}
                )
                batch_bytes += len(files[-1]["text"])
                if batch_bytes >= BYTES_PER_BATCH:
                    yield pa.RecordBatch.from_pylist(files, arrow_schema)
                    files, batch_bytes = [], 0
        yield pa.RecordBatch.from_pylist(files, arrow_schema)

    schema = ", ".join(
        [*(f"{key} string" for key in keys), "block bigint", "text binary"]
    )
    # Hint a sort-merge join, because Spark estimates the files to be no larger than the list of their folders.
    return hint_sort_merge(
        spread(outputs, *keys)
        .mapInArrow(read_files, schema)
        .withColumn("text", col("text").cast("string"))
    )
