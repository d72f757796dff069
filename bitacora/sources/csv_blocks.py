"""Split CSV files of any size into blocks of complete records, allowing for line breaks in quoted fields.

A task that starts in the middle of a file cannot know whether it is inside quotes. Each chunk (a run of consecutive
lines) is therefore parsed for both starting states, and only a few flags per chunk are propagated through the file to
resolve the actual state. Chunks are materialized by the task that read them. Only the lines that continue an earlier
record are shuffled, to that record's block.

Chunk metadata is materialized before it is joined back to the chunks, so Spark knows its size and shuffles the text
only if the metadata is too large to broadcast.
"""

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_size,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count_if,
    first,
    is_valid_utf8,
    isnotnull,
    isnull,
    lag,
    last,
    left,
    length,
    lit,
    monotonically_increasing_id,
    nullif,
    sort_array,
    struct,
    substr,
    when,
)

from bitacora.functions.csv_text import (
    closes_quote,
    csv_fields,
    csv_records,
    has_unclosed_quote,
    first_csv_record,
    first_record_length,
)
from bitacora.session import run_concurrently
from bitacora.sources.damage import (
    READ_EXCEPTIONS,
    UnreadableExportError,
    is_read_failure,
)
from bitacora.storage import literal, materialize, materialize_and_check

LINES_PER_RUN = 1024
# A record must fit in one task. Only stray quotes that are far apart produce a record with more characters than this.
MAX_RECORD_LENGTH = 128 << 20
CHUNK_KEYS = ["file", "place"]


def _read_lines(spark: SparkSession, paths: list[str]) -> DataFrame:
    return spark.read.option("ignoreCorruptFiles", False).text(
        paths, lineSep="\n", recursiveFileLookup=True
    )


def _chunk_lines(lines: DataFrame, lines_per_run: int) -> DataFrame:
    """Concatenate adjacent lines into ``(file, place, text)`` chunks, without the shuffle an aggregation would need."""

    def concat_adjacent_lines(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            key_changed = pc.or_(
                *(
                    pc.not_equal(batch[key][1:], batch[key][:-1])
                    for key in ("file", "split")
                )
            )
            starts = np.union1d(
                np.arange(0, len(batch), lines_per_run), np.flatnonzero(key_changed) + 1
            )
            runs = pa.ListArray.from_arrays(
                np.append(starts, len(batch)), batch["text"]
            )
            yield batch.drop_columns("text").take(starts).append_column(
                "text", pc.binary_join(runs, b"\n")
            )

    indexed_lines = lines.select(
        col("_metadata.file_path").alias("file"),
        col("_metadata.file_block_start").alias("split"),
        monotonically_increasing_id().alias("order"),
        col("value").cast("binary").alias("text"),
    )
    runs = indexed_lines.mapInArrow(
        concat_adjacent_lines, "file string, split bigint, order bigint, text binary"
    )
    text = concat(col("text").cast("string"), lit("\n"))
    return runs.select(
        "file", array("split", "order").alias("place"), text.alias("text")
    )


def _read_chunks(
    spark: SparkSession, paths: list[str], lines_per_run: int
) -> tuple[DataFrame, bool]:
    """Return materialized chunks with quote flags for both starting states, and whether any chunk is invalid UTF-8."""
    runs = _chunk_lines(_read_lines(spark, paths), lines_per_run)
    quote_prefixed = concat(lit('"'), "text")
    metadata = {
        "open_from_outside": has_unclosed_quote("text"),
        "open_from_inside": has_unclosed_quote(quote_prefixed),
        "overhang": nullif(first_record_length(quote_prefixed), lit(0)) - 1,
        "closes_quote": closes_quote("text"),
        "length": length("text"),
    }
    return materialize_and_check(
        runs.withColumns(metadata | {"garbled": ~is_valid_utf8("text")}), col("garbled")
    )


def _find_continuation_chunks(runs: DataFrame) -> DataFrame:
    """Return the chunks that start inside quotes, with ``home`` set to the ``place`` at which their record began.

    A chunk either sets the quote state regardless of its previous value, preserves it, or toggles it. The state after a
    chunk is therefore the last state that was set, flipped once for every toggling chunk since.

    A quote that is never closed is treated as a literal character. All later quotes are paired, so no later record has
    a line break and the later chunks are left unchanged. ``overlong`` flags chunks of a record too large for one task.
    """
    cumulative = Window.partitionBy("file").orderBy("place")
    preceding = cumulative.rowsBetween(Window.unboundedPreceding, -1)
    from_outside = col("open_from_outside")
    from_inside = col("open_from_inside")
    toggled = col("turned")
    base_state = last(
        when(from_outside == from_inside, from_outside != toggled), ignorenulls=True
    ).over(cumulative)
    begins_record = ~col("starts_open") | isnotnull("overhang")
    last_closing = F.max(when(col("closes_quote"), col("place"))).over(
        Window.partitionBy("file")
    )
    record_length = F.sum(coalesce("overhang", "length")).over(
        Window.partitionBy("file", "home")
    )
    return (
        runs.withColumn(
            "turned", count_if(from_outside & ~from_inside).over(cumulative) % 2 == 1
        )
        .withColumn("ends_open", base_state.eqNullSafe(True) != toggled)
        .withColumn("starts_open", lag("ends_open", default=False).over(cumulative))
        .withColumn("home", F.max(when(begins_record, col("place"))).over(preceding))
        .withColumn("last_closing", last_closing)
        .filter("starts_open AND place <= last_closing")
        .select(
            *CHUNK_KEYS, "home", (record_length > MAX_RECORD_LENGTH).alias("overlong")
        )
    )


def _merge_split_records(runs: DataFrame, continuations: DataFrame) -> DataFrame:
    """Move the continuation lines of each split record to the chunk in which that record begins."""
    split_offset = coalesce("overhang", "length")
    fragments = runs.select(*CHUNK_KEYS, left("text", split_offset).alias("text")).join(
        continuations, CHUNK_KEYS
    )
    suffix = array_join(
        sort_array(collect_list(struct("place", "text")))["text"], ""
    ).alias("ending")
    suffixes = (
        fragments.groupBy("file", "home").agg(suffix).withColumnRenamed("home", "place")
    )
    updates = materialize(suffixes.join(continuations, CHUNK_KEYS, "full"))
    remaining_text = when(isnull("home"), col("text")).otherwise(
        substr("text", split_offset + 1)
    )
    return runs.join(updates, CHUNK_KEYS, "left").withColumn(
        "text", concat_ws("", remaining_text, "ending")
    )


def _exclude_files(runs: DataFrame, invalid_runs: DataFrame) -> DataFrame:
    return runs.join(
        materialize(invalid_runs.select("file").distinct()), "file", "left_anti"
    )


def _build_record_blocks(runs: DataFrame) -> tuple[DataFrame, bool]:
    """Return record blocks and whether any record is overlong. Files with such a record are dropped before merging."""
    continuations, has_continuations = materialize_and_check(
        _find_continuation_chunks(runs), lit(True)
    )
    has_overlong = has_continuations and not continuations.filter("overlong").isEmpty()
    if has_overlong:
        runs = _exclude_files(runs, continuations.filter("overlong"))
    if has_continuations:
        runs = _merge_split_records(runs, continuations)
    # The line reader already stripped the file's BOM. Prepend an empty line to preserve one in a block's first cell.
    padded = concat(lit("\n"), "text")
    blocks = runs.select(
        *CHUNK_KEYS,
        csv_records(padded).alias("lines"),
        first_csv_record(padded).alias("opening"),
    )
    return blocks, has_overlong


def read_record_blocks(
    spark: SparkSession, path: str, lines_per_run: int = LINES_PER_RUN
) -> DataFrame:
    """Read a file or folder as ``(file, place, lines, opening)`` blocks of records, with ``place`` as the sort key.

    The records do not depend on ``lines_per_run``. A block has roughly that many lines, plus the rest of its last
    record. A quote that is never closed is treated as a literal character. ``opening`` is the block's first record,
    extracted without splitting the others, or null if the block has no records.

    Raises:
        UnreadableExportError: if a file is not UTF-8, or has a record longer than ``MAX_RECORD_LENGTH``.
    """
    runs, has_invalid_utf8 = _read_chunks(spark, [str(path)], lines_per_run)
    if has_invalid_utf8:
        raise UnreadableExportError(f"{path} is not UTF-8")
    blocks, has_overlong = _build_record_blocks(runs)
    if has_overlong:
        raise UnreadableExportError(
            f"{path} has a record over {MAX_RECORD_LENGTH} characters; a quote may be astray"
        )
    return blocks


def _is_readable(spark: SparkSession, path: str) -> bool:
    try:
        _read_lines(spark, [path]).count()
    except READ_EXCEPTIONS as error:
        if not is_read_failure(error):
            raise
        return False
    return True


def _read_valid_file_chunks(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Return the chunks of all fully readable UTF-8 files. Files are checked individually only after a read failure."""
    try:
        runs, has_invalid_utf8 = _read_chunks(spark, paths, LINES_PER_RUN)
    except READ_EXCEPTIONS as error:
        if not is_read_failure(error):
            raise
        readable_mask = run_concurrently(
            spark, (partial(_is_readable, spark, path) for path in paths)
        )
        runs, has_invalid_utf8 = _read_chunks(
            spark, list(compress(paths, readable_mask)), LINES_PER_RUN
        )
    return _exclude_files(runs, runs.filter("garbled")) if has_invalid_utf8 else runs


def read_headed_blocks(spark: SparkSession, files: Sequence[str]) -> DataFrame:
    """Read data records as ``(file, header, lines, first_row)`` blocks. Each file has its own header, which is row 1.

    A file that is not UTF-8, has an overlong record or cannot be read is skipped without affecting the others.
    """
    blocks, _ = _build_record_blocks(
        _read_valid_file_chunks(spark, list(map(literal, files)))
    )
    cumulative = Window.partitionBy("file").orderBy("place")
    whole_file = cumulative.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    block_offsets = blocks.select(
        *CHUNK_KEYS, "opening", array_size("lines").alias("size")
    ).select(
        *CHUNK_KEYS,
        "size",
        (F.sum("size").over(cumulative) - col("size")).alias("before"),
        first("opening", ignorenulls=True).over(whole_file).alias("header_line"),
    )
    num_header_lines = (col("before") == 0).cast("int")
    return blocks.join(materialize(block_offsets), CHUNK_KEYS).select(
        "file",
        csv_fields("header_line").alias("header"),
        F.slice("lines", num_header_lines + 1, col("size")).alias("lines"),
        (col("before") + num_header_lines + 1).alias("first_row"),
    )
