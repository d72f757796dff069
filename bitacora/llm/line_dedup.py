"""Deduplication of repeated runs of lines by winnowing, using only DataFrame functions.

A run of consecutive lines is *long* if it has at least ``min_lines`` lines or ``min_words`` words. The shortest long
run starting at each line is a window, and its minimum line hash is a fingerprint (Schleimer, Wilkerson and Aiken,
2003). Every long run contains a full window, so all its occurrences select the same line. Positions are joined on the
fingerprint, matches are extended in both directions, and extended runs that also occur earlier are removed. An
extension need not exceed one window, because the next fingerprint covers what follows.

Each occurrence is compared only with the earliest in its group, never pairwise, so the cost per copy is constant
however often a passage is repeated. Only line hashes are shuffled until the final step that rewrites the texts.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_except,
    array_join,
    array_max,
    array_min,
    array_position,
    btrim,
    coalesce,
    col,
    collect_set,
    explode,
    get,
    inline,
    least,
    lit,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from bitacora.functions.base import let
from bitacora.llm.frames import (
    WHITESPACE,
    document_key,
    unique_column_name,
    with_struct_fields,
    with_group_aggregate,
    word_count,
)
from bitacora.storage import materialize


@dataclass(frozen=True)
class RunThreshold:
    """Minimum length, in either lines or words, for a run of lines to count as a duplicate."""

    min_lines: int = 3
    min_words: int = 50

    def __post_init__(self):
        if min(self.min_lines, self.min_words) < 1:
            raise ValueError("min_lines and min_words must be at least 1")

    @property
    def reach(self) -> int:
        """Maximum lines in an extended match: a full window, and at least two so that extensions overlap."""
        return max(self.min_lines, 2)

    def holds(self, lines: Column) -> Column:
        """Return whether an array of lines meets the line or word threshold."""
        num_words = aggregate(
            lines, lit(0).cast("long"), lambda total, line: total + line["words"]
        )
        return (size(lines) >= self.min_lines) | (num_words >= self.min_words)


def _hash_lines(docs: DataFrame) -> DataFrame:
    """Return ``(doc, lines)`` with the line number, hash and word count of each non-blank line."""

    def build_line_struct(line: Column, line_number: Column) -> Column:
        line_hash = xxhash64(btrim(line, lit(WHITESPACE)))
        return struct(
            line_number.alias("number"),
            line_hash.alias("hash"),
            word_count(line).alias("words"),
        )

    lines = F.filter(
        transform(split("text", "\n"), build_line_struct),
        lambda line: line["words"] > 0,
    )
    return docs.select(document_key().alias("doc"), lines.alias("lines"))


def _select_fingerprints(hashed_docs: DataFrame, threshold: RunThreshold) -> DataFrame:
    """Return each selected line's ``fingerprint``, context lines (``around``) and offset within them (``before``)."""
    lines = col("lines")

    def find_min_hash_position(_: Column, start: Column) -> Column:
        runs = array(
            *(
                F.slice(lines, start + 1, length)
                for length in range(1, threshold.min_lines + 1)
            )
        )
        hashes = get(F.filter(runs, lambda run: threshold.holds(run)), 0)["hash"]
        return let(
            hashes,
            lambda window: start
            + array_position(window, array_min(window)).cast("int")
            - 1,
        )

    def build_fingerprint_struct(position: Column) -> Column:
        num_before = least(position, lit(threshold.reach - 1))
        context = F.slice(
            lines, position - num_before + 1, num_before + threshold.reach
        )
        return struct(
            lines[position]["hash"].alias("fingerprint"),
            num_before.alias("before"),
            context.alias("around"),
        )

    positions = array_distinct(array_compact(transform(lines, find_min_hash_position)))
    return hashed_docs.select(
        "doc", inline(transform(positions, build_fingerprint_struct))
    )


def _extend_matches(positions: DataFrame, threshold: RunThreshold) -> DataFrame:
    """Return ``(doc, run, first, last)`` for every long run, up to one window wide, that contains a given position."""
    runs = [
        when(
            col("before") >= lookback,
            F.slice("around", col("before") - lookback + 1, lookback + 1 + lookahead),
        )
        for lookback in range(threshold.reach)
        for lookahead in range(threshold.reach - lookback)
    ]

    def summarize_run(run: Column) -> Column:
        return struct(
            struct(
                xxhash64(run["hash"]).alias("lines"),
                F.hash(run["words"]).alias("words"),
            ).alias("run"),
            array_min(run["number"]).alias("first"),
            array_max(run["number"]).alias("last"),
        )

    long_runs = F.filter(array_compact(array(*runs)), lambda run: threshold.holds(run))
    return positions.select(
        "doc", inline(array_distinct(transform(long_runs, summarize_run)))
    )


def _find_duplicate_lines(docs: DataFrame, threshold: RunThreshold) -> DataFrame:
    """Return ``(doc, numbers)`` with the line numbers to remove from each document that has duplicates."""
    positions = _select_fingerprints(materialize(_hash_lines(docs)), threshold)
    matches = with_group_aggregate(
        positions, "fingerprint", "places", F.sum, lit(1), ["doc"]
    ).filter("places > 1")

    location = struct("doc", "first")
    runs = with_group_aggregate(
        materialize(_extend_matches(matches, threshold)),
        "run",
        "earliest",
        F.min,
        location,
        ["doc"],
    )
    duplicates = runs.filter(location > col("earliest")).select(
        "doc", explode(sequence("first", "last")).alias("number")
    )
    return materialize(
        duplicates.groupBy("doc").agg(
            sort_array(collect_set("number")).alias("numbers")
        )
    )


def _remove_duplicate_lines(
    docs: DataFrame, threshold: RunThreshold, fields: list[str]
) -> DataFrame:
    """Return the documents with the requested ``fields``: the deduplicated ``text``, ``removed_lines``, or both."""
    temp_col = unique_column_name(docs, "repeats")
    duplicates = _find_duplicate_lines(docs, threshold).select(
        struct("*").alias(temp_col)
    )
    removed_numbers = col(temp_col)["numbers"]

    def rebuild_text(lines: Column) -> Column:
        remaining_numbers = array_except(
            sequence(lit(0), size(lines) - 1), removed_numbers
        )
        return array_join(
            transform(remaining_numbers, lambda line_number: lines[line_number]), "\n"
        )

    output_cols = {
        "text": when(removed_numbers.isNull(), col("text")).otherwise(
            let(split("text", "\n"), rebuild_text)
        ),
        "removed_lines": coalesce(removed_numbers, array().cast("array<int>")),
    }
    # The duplicates table grows with the corpus, so never broadcast it. A shuffle hash join avoids sorting the texts.
    joined = docs.join(
        duplicates.hint("shuffle_hash"), document_key() == col(temp_col)["doc"], "left"
    )
    return with_struct_fields(
        joined, struct(*(output_cols[field].alias(field) for field in fields))
    ).drop(temp_col)


def with_removed_lines(
    docs: DataFrame, threshold: RunThreshold = RunThreshold()
) -> DataFrame:
    """Remove all but the earliest occurrence of each long run from ``text``, and add ``removed_lines`` (0-based).

    Occurrences are ordered by ``doc_id``, then by starting line. Null IDs sort last, and different texts with the same
    ID are ordered by hash. Rows with the same ID and text are treated as one document: they get the same result and do
    not count as duplicates of each other.

    Lines are split on line feeds, trimmed of whitespace and compared by 64-bit hash. Blank lines neither count towards
    nor interrupt a run, and are removed along with an enclosing run. All rows are preserved: null text stays null, and
    a text with all its lines removed becomes empty. Empty input gives empty output.
    """
    return _remove_duplicate_lines(docs, threshold, ["text", "removed_lines"])


def drop_repeated_runs(
    docs: DataFrame, threshold: RunThreshold = RunThreshold()
) -> DataFrame:
    """Deduplicate ``text`` like :func:`with_removed_lines`, without adding ``removed_lines``."""
    return _remove_duplicate_lines(docs, threshold, ["text"])
