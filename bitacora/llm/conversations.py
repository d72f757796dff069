"""Detect faults in chat logs and repair them into alternating turns at minimum edit cost.

Spark sorts the turns, flags their faults and groups them into chunks of bounded size. Only two characters per turn are
passed to :mod:`bitacora.llm.turn_edits`, which selects the edits. A typical conversation fits in one chunk, and its
texts are shuffled once. A long one is split into chunks across many tasks, and a tree reduction resolves the states at
the chunk boundaries.
"""

import hashlib
import math
from collections.abc import Callable, Iterator
from functools import cache
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrays_zip,
    arrow_udf,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    count_if,
    expr,
    get,
    greatest,
    inline,
    isnull,
    lag,
    lead,
    left,
    lit,
    monotonically_increasing_id,
    posexplode,
    right,
    row_number,
    rtrim,
    sha2,
    sort_array,
    struct,
    transform,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

from bitacora.llm import turn_edits
from bitacora.llm.frames import WHITESPACE, with_group_aggregate
from bitacora.llm.turn_edits import (
    BLANK,
    CLOSING,
    DUPLICATE,
    END,
    SOUND,
    START,
    TRUNCATED,
    EditCosts,
    Edge,
)
from bitacora.operators.ordering import with_sequence_columns
from bitacora.storage import materialize, materialize_and_check

MAX_CHUNK_TURNS = 256
MAX_CHUNK_BYTES = 1 << 20
SENTENCE_TERMINATORS = ".!?"
VALID_ROLE_TRANSITIONS = ("su", "ua", "au")
FAULTS = {"blank": BLANK, "duplicate": DUPLICATE, "truncated": TRUNCATED}
COUNT_COLUMNS = ("gaps", *FAULTS, "illegal", "cost")

_SORT_COLUMNS = ["turn", "role", "text"]
_STEP_SCHEMA = "array<struct<source: int, target: int, cost: bigint, digits: int>>"
_ENDPOINTS_SCHEMA = "array<struct<source: int, target: int>>"
_REPAIR_SCHEMA = "struct<cost: bigint, edits: array<struct<letter: string, place: int, role: string>>>"


def _map_rows(
    func: Callable[..., object], return_type: str, *inputs: Column | str
) -> Column:
    """Apply ``func`` row by row to a few small columns using a batched Arrow UDF."""
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def apply(*columns: pa.Array) -> pa.Array:
        rows = zip(*(column.to_pylist() for column in columns))
        # Memoize when the inputs are hashable, since most conversations share a few role and fault patterns.
        row_func = (
            func
            if any(pa.types.is_nested(column.type) for column in columns)
            else cache(func)
        )
        return pa.array([row_func(*row) for row in rows], arrow_type)

    # The UDF is deterministic. The flag only stops Spark from re-evaluating it for a downstream filter.
    return arrow_udf(apply, return_type).asNondeterministic()(*inputs)


def _with_default_endpoints(df: DataFrame) -> DataFrame:
    return df.withColumns({"source": lit(START), "target": lit(END)})


def _order_short_conversations(turns: DataFrame) -> DataFrame:
    """Add each turn's position, predecessor and duplicate flag, for conversations that fit in one chunk."""
    window = Window.partitionBy("conversation").orderBy(*_SORT_COLUMNS)
    sequenced = turns.select(
        "*",
        row_number().over(window).alias("position"),
        isnull(lead("role").over(window)).alias("is_last"),
        *(
            lag(name).over(window).alias(f"previous_{name}")
            for name in ("turn", "role")
        ),
    )
    occurrence = row_number().over(
        Window.partitionBy("conversation", "role", "text").orderBy("position")
    )
    return sequenced.withColumns({"seen": occurrence > 1, "piece": lit(0).cast("long")})


def _order_long_conversations(turns: DataFrame) -> DataFrame:
    """Add each turn's position, predecessor and duplicate flag, for conversations of any length.

    Avoids shuffling a whole conversation to one task, even if it consists of a single repeated turn.
    """
    # Materialize, because a retried task could assign different ids and send some rows to another slice.
    with_row_ids = materialize(turns.withColumn("copy", monotonically_increasing_id()))
    sequenced = with_sequence_columns(
        with_row_ids,
        ["conversation"],
        [*_SORT_COLUMNS, "copy"],
        previous=["turn", "role"],
    )
    keyed = materialize(
        sequenced.withColumn(
            "said", struct("conversation", "role", sha2("text", 256).alias("hash"))
        )
    )
    with_first_position = with_group_aggregate(
        keyed, "said", "first_position", F.min, col("position"), ["position"]
    )
    return with_first_position.selectExpr(
        "*",
        "position = group_size AS is_last",
        "position > first_position AS seen",
        "(position - 1) div piece_turns AS piece",
    )


def _aggregate_chunks(ordered_turns: DataFrame) -> DataFrame:
    """Aggregate turns into one row per chunk, with its fault counts, sorted ``rows`` and their ``shapes``."""
    last_char = right(rtrim("text", lit(WHITESPACE)), lit(1))
    initial = left("role", lit(1))
    transition = concat(left("previous_role", lit(1)), initial)
    fault = (
        when(last_char == "", BLANK)
        .when(col("seen"), DUPLICATE)
        .when(~last_char.isin(*SENTENCE_TERMINATORS), TRUNCATED)
    )
    role_code = when(initial.isin(*turn_edits.INITIALS), initial).otherwise(
        turn_edits.OTHER_ROLE
    )
    gap_size = greatest(
        col("turn").cast("decimal(20,0)") - col("previous_turn") - 1, lit(0)
    )
    row = struct(
        "position", concat(role_code, "fault").alias("shape"), "turn", "role", "text"
    )
    chunks = (
        ordered_turns.withColumn("fault", fault.otherwise(SOUND))
        .groupBy("conversation", "piece")
        .agg(
            F.sum(gap_size).try_cast("long").alias("gaps"),
            *(
                count_if(col("fault") == code).alias(name)
                for name, code in FAULTS.items()
            ),
            count_if(~transition.isin(*VALID_ROLE_TRANSITIONS)).alias("illegal"),
            bool_or("is_last").alias("is_last"),
            sort_array(collect_list(row)).alias("rows"),
        )
    )
    end_marker = when(col("is_last"), CLOSING).otherwise("")
    return chunks.withColumn("shapes", concat(array_join("rows.shape", ""), end_marker))


def _edges(steps: list[list[dict]]) -> list[list[Edge]]:
    return [[Edge(**edge) for edge in step] for step in steps]


def _merge_steps(steps: list[list[dict]]) -> list[Edge]:
    return turn_edits.collapse_steps(_edges(steps))


def _find_step_endpoints(
    steps: list[list[dict]], source: int, target: int
) -> list[tuple[int, int]]:
    return [
        (edge.source, edge.target)
        for edge in turn_edits.find_shortest_path(_edges(steps), source, target)
    ]


def _resolve_chunk_endpoints(steps: DataFrame, fan_in: int) -> DataFrame:
    """Return each chunk's ``source`` and ``target`` state on its conversation's shortest path, given its ``step``.

    Consecutive chunks are merged recursively until one remains per conversation, then endpoints are resolved top-down.
    """
    members = sort_array(collect_list(struct("piece", "step"))).alias("members")
    groups = steps.groupBy(
        "conversation", expr(f"piece div {fan_in}").alias("run")
    ).agg(members)
    groups, needs_merge = materialize_and_check(
        groups.withColumnRenamed("run", "piece"), col("piece") > 0
    )
    if needs_merge:
        merged = groups.select(
            "conversation",
            "piece",
            _map_rows(_merge_steps, _STEP_SCHEMA, "members.step").alias("step"),
        )
        groups = groups.join(
            _resolve_chunk_endpoints(merged, fan_in), ["conversation", "piece"]
        )
    else:
        groups = _with_default_endpoints(groups)
    resolved = groups.withColumn(
        "ends",
        _map_rows(
            _find_step_endpoints, _ENDPOINTS_SCHEMA, "members.step", "source", "target"
        ),
    )
    members = resolved.select("conversation", inline(arrays_zip("members", "ends")))
    return materialize(members.select("conversation", "members.piece", "ends.*"))


def _chunk_long_conversations(
    turns: DataFrame, costs: EditCosts, fan_in: int
) -> DataFrame:
    chunks = materialize(_aggregate_chunks(_order_long_conversations(turns)))
    step = _map_rows(
        lambda shapes: turn_edits.collapse_steps(costs.steps(shapes)),
        _STEP_SCHEMA,
        "shapes",
    )
    endpoints = _resolve_chunk_endpoints(
        chunks.select("conversation", "piece", step.alias("step")), fan_in
    )
    return chunks.join(endpoints, ["conversation", "piece"])


def _repair_chunks(chunks: DataFrame, costs: EditCosts) -> DataFrame:
    def apply_edit(edit: Column) -> Column:
        row = get("rows", edit["place"])
        role = coalesce(edit["role"], row["role"])
        text = coalesce(row["text"], lit(""))
        return struct(
            row["turn"].alias("turn"),
            edit["letter"].alias("edit"),
            role.alias("role"),
            text.alias("text"),
        )

    with_repairs = chunks.withColumn(
        "repair",
        _map_rows(costs.cheapest_edits, _REPAIR_SCHEMA, "shapes", "source", "target"),
    )
    return with_repairs.select(
        "conversation.conv_id",
        "piece",
        "is_last",
        *COUNT_COLUMNS[:-1],
        "repair.cost",
        array_join("repair.edits.letter", "").alias("audit"),
        transform(
            F.filter("repair.edits", lambda edit: edit["letter"] != "D"), apply_edit
        ).alias("turns"),
    )


def repair_conversations(
    turns: DataFrame, costs: EditCosts | None = None, piece_turns: int = MAX_CHUNK_TURNS
) -> DataFrame:
    """Repair rows of ``conv_id``, ``turn``, ``role`` and ``text`` into an optional system turn and complete exchanges.

    Returns a materialized DataFrame with one row per ``conv_id`` and ``piece`` (the zero-based chunk index), where
    ``is_last`` flags the final chunk:

    - ``gaps``: the count of missing turn numbers, or null if it overflows a long.
    - ``blank``, ``duplicate``, ``truncated``: the counts of turns that contain only whitespace, repeat an earlier role
      and text, or do not end in ``.``, ``!`` or ``?``. Each turn counts towards its first matching fault only.
    - ``illegal``: the count of invalid role transitions. Roles are compared by their first letter.
    - ``cost`` and ``audit``: the minimum cost and its edit script, with a letter for each Keep, Rerole, Delete or
      Insert. Blank and duplicate turns are always deleted. Ties are broken alphabetically by ``audit``.
    - ``turns``: the repaired ``role`` and ``text``, with their ``edit`` and original ``turn``, if any.

    Turns are sorted by number (nulls first), then by role and text. A null role or text is treated as a single space,
    and rows with a null ``conv_id`` form one conversation. A repeated row counts as a duplicate. Other columns are
    ignored, empty input returns no rows, and each text must fit in a task. ``piece_turns`` only affects the chunking.
    """
    if piece_turns < 2:
        raise ValueError("a piece must have room for two turns")
    costs = costs or EditCosts()
    normalized = turns.select(
        struct("conv_id").alias("conversation"),
        "turn",
        *(
            coalesce(col(name).cast("string"), lit(" ")).alias(name)
            for name in ("role", "text")
        ),
    )
    turns_per_chunk = expr(
        f"least({piece_turns}, {MAX_CHUNK_BYTES} div (max(octet_length(text)) + 1) + 1)"
    )
    sizes = normalized.groupBy("conversation").agg(
        count("*").alias("rows"), turns_per_chunk.alias("piece_turns")
    )
    long_convs = materialize(sizes.where("rows > piece_turns").drop("rows"))

    chunks = _with_default_endpoints(
        _aggregate_chunks(
            _order_short_conversations(
                normalized.join(long_convs, "conversation", "left_anti")
            )
        )
    )
    if not long_convs.isEmpty():
        chunks = chunks.unionByName(
            _chunk_long_conversations(
                normalized.join(long_convs, "conversation"), costs, piece_turns
            )
        )
    return materialize(_repair_chunks(chunks, costs))


def explode_repaired_turns(chunks: DataFrame) -> DataFrame:
    """Return one row per repaired turn. The ``piece`` and ``place`` columns define the turn order."""
    exploded = chunks.select(
        "conv_id", "piece", posexplode("turns").alias("place", "repaired")
    )
    return exploded.select("conv_id", "piece", "place", "repaired.*")


def _summarize_conversation(chunks: Iterator[dict]) -> dict:
    """Summarize one conversation from its sorted chunks, holding one chunk in memory at a time."""
    digest, audits, totals, separator = (
        hashlib.sha256(),
        [],
        dict.fromkeys(COUNT_COLUMNS, 0),
        "",
    )
    for chunk in chunks:
        audits.append(chunk["audit"])
        totals = {
            name: total + (math.inf if chunk[name] is None else chunk[name])
            for name, total in totals.items()
        }
        if chunk["lines"]:
            digest.update((separator + chunk["lines"]).encode())
            separator = "\n"
    int64_totals = {
        name: total if total < 1 << 63 else None for name, total in totals.items()
    }
    return {
        **int64_totals,
        "audit": "".join(audits),
        "repaired_sha256": digest.hexdigest(),
    }


def build_repair_report(chunks: DataFrame) -> DataFrame:
    """Return each conversation's counts, its full ``audit`` and the SHA-256 of its repaired ``role:text`` lines.

    Partial digests cannot be merged, so the chunks of a long conversation are streamed through a single task.
    """
    lines = array_join(
        transform("turns", lambda turn: concat_ws(":", turn["role"], turn["text"])),
        "\n",
    )
    is_single_chunk = (col("piece") == 0) & col("is_last")
    single_chunk = chunks.where(is_single_chunk).select(
        "conv_id", *COUNT_COLUMNS, "audit", sha2(lines, 256).alias("repaired_sha256")
    )
    arrow_schema = to_arrow_schema(single_chunk.schema)

    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for start in range(len(batch))
            for row in batch.slice(start, 1).to_pylist()
        )
        for conv_id, group in groupby(rows, itemgetter("conv_id")):
            yield pa.RecordBatch.from_pylist(
                [{"conv_id": conv_id, **_summarize_conversation(group)}], arrow_schema
            )

    multi_chunk = chunks.where(~is_single_chunk).select(
        "conv_id", "piece", *COUNT_COLUMNS, "audit", lines.alias("lines")
    )
    sorted_chunks = multi_chunk.repartition("conv_id").sortWithinPartitions(
        "conv_id", "piece"
    )
    return single_chunk.unionByName(
        sorted_chunks.mapInArrow(summarize_partition, single_chunk.schema)
    )
