"""Main text extraction from web pages, using consensus across pages from the same host.

Scoring a page in isolation fails when its article is short and a sidebar is long. However, a host builds its pages from
a few templates. Each page therefore votes for the path of its top-scoring container, and text is extracted from the
paths that win a majority on that host. Pages are parsed once, and their HTML is never shuffled.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_join,
    array_max,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    count_if,
    explode,
    flatten,
    isnotnull,
    lit,
    lower,
    nullif,
    octet_length,
    regexp_extract,
    sort_array,
    struct,
    transform,
    when,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from bitacora.functions.base import ColumnOrName, as_column, let
from bitacora.llm.batches import map_texts
from bitacora.llm.page_outlines import outline
from bitacora.operators.salting import salted_lookup_join
from bitacora.storage import materialize

MIN_VOTES = 2
# A content path needs this fraction of its host's votes, which caps each host at 1,000 paths.
MIN_VOTE_SHARE = 0.001
BROADCAST_THRESHOLD_BYTES = 8 << 20

_OUTLINE_SCHEMA = (
    "struct<blocks: array<string>, containers: "
    "array<struct<score: double, path: string, build: bigint, named: boolean, first: int, stop: int>>>"
)


def host_of(url: ColumnOrName) -> Column:
    """Extract the lowercase host from a URL, without the port. Return null if there is no host."""
    host_pattern = r"\A\s*(?:[A-Za-z][A-Za-z0-9+.-]*:(?=//))?(?://)?(?:[^/?#@]*@)?(\[[^\]/]*\]|[^/?#:\s]*)"
    return nullif(lower(regexp_extract(url, host_pattern, 1)), lit(""))


def outline_pages(pages: DataFrame) -> DataFrame:
    """Parse pages into ``host``, ``blocks`` and scored ``containers``, nesting all columns but ``html`` in ``page``."""
    arrow_type = to_arrow_type(DataType.fromDDL(_OUTLINE_SCHEMA))

    def parse_batch(html_batch: pa.Array) -> pa.Array:
        return pa.array(
            [
                outline(html.decode("utf-8-sig", "replace"))
                for html in html_batch.to_pylist()
            ],
            arrow_type,
        )

    page = struct(
        *(as_column(name) for name in pages.columns if name.lower() != "html")
    )
    parsed = pages.select(
        page.alias("page"),
        host_of("url").alias("host"),
        map_texts(parse_batch, _OUTLINE_SCHEMA, "html").alias("outline"),
    )
    return parsed.select("page", "host", "outline.*")


def select_content_paths(outlines: DataFrame, min_votes: int = MIN_VOTES) -> DataFrame:
    """Return ``winners`` per ``host``: the paths with the top-scoring container on most pages where they appear.

    This gives each of a host's templates its own content path. Pages with no text or no host do not vote.
    """
    scored_pages = outlines.select(
        "host", "containers", array_max("containers").alias("best")
    )
    page_paths = scored_pages.where("host IS NOT NULL AND best.score > 0").select(
        "host",
        col("best.path").alias("choice"),
        explode(array_distinct("containers.path")).alias("path"),
    )
    vote_counts = page_paths.groupBy("host", "path").agg(
        count("*").alias("pages"), count_if(col("path") == col("choice")).alias("votes")
    )
    vote_counts = materialize(vote_counts.where("votes > 0"))
    host_totals = vote_counts.groupBy("host").agg(F.sum("votes").alias("turnout"))
    majority_paths = vote_counts.where(
        (col("votes") >= min_votes) & (2 * col("votes") > col("pages"))
    ).join(host_totals, "host")
    content_paths = majority_paths.where(
        col("votes") >= MIN_VOTE_SHARE * col("turnout")
    )
    return content_paths.groupBy("host").agg(
        sort_array(collect_list("path")).alias("winners")
    )


def _join_content_paths(
    outlines: DataFrame, content_paths: DataFrame, broadcast_bytes: int
) -> DataFrame:
    """Broadcast-join the content paths if their measured size allows; otherwise salt the join to handle host skew."""
    content_paths = materialize(content_paths)
    size_bytes = (
        content_paths.agg(
            F.sum(octet_length(concat_ws(" ", "host", "winners")))
        ).first()[0]
        or 0
    )
    if size_bytes <= broadcast_bytes:
        return outlines.join(broadcast(content_paths), "host", "left")
    return salted_lookup_join(outlines, content_paths, ["host"], ["page"])


def extract_from_outlines(
    outlines: DataFrame,
    content_paths: DataFrame,
    broadcast_bytes: int = BROADCAST_THRESHOLD_BYTES,
) -> DataFrame:
    """Like :func:`extract_main_text`, but use stored outlines and content paths from this or an earlier crawl."""

    def assemble_text(best: Column) -> Column:
        def is_continuation(container: Column) -> Column:
            has_comparable_score = 2 * container["score"] >= best["score"]
            return when(
                container["build"] == best["build"],
                container["named"] | has_comparable_score,
            ).otherwise(
                container["named"]
                & has_comparable_score
                & (container["path"] == best["path"])
            )

        def get_blocks(container: Column) -> Column:
            return F.slice(
                "blocks", container["first"] + 1, container["stop"] - container["first"]
            )

        return array_join(
            flatten(transform(F.filter("containers", is_continuation), get_blocks)), " "
        )

    consensus_container = array_max(
        F.filter(
            "containers", lambda container: array_contains("winners", container["path"])
        )
    )
    joined = _join_content_paths(outlines, content_paths, broadcast_bytes).withColumn(
        "agreed", consensus_container
    )
    best = coalesce("agreed", array_max("containers"))
    output_cols = {
        "text": let(best, assemble_text),
        "path": best["path"],
        "by_consensus": isnotnull("agreed"),
    }
    passthrough_cols = (
        name
        for name in outlines.schema["page"].dataType.names
        if name.lower() not in output_cols
    )
    return joined.select(
        *(col("page")[name].alias(name) for name in passthrough_cols),
        *(column.alias(name) for name, column in output_cols.items())
    )


def extract_main_text(pages: DataFrame, min_votes: int = MIN_VOTES) -> DataFrame:
    """Replace each page's ``html`` with its article ``text``, using the content paths of the host in its ``url``.

    The text consists of the blocks of the top-scoring container on a content path and its continuations on the same
    path, joined by single spaces in page order. ``path`` is that container's path. A page with no host, or with none
    of its host's content paths, falls back to its own scores and has ``by_consensus`` set to false. Ties go to the
    path that sorts last.

    All rows and other columns are preserved, except that existing columns with those three names are replaced. Null,
    empty and boilerplate-only pages get empty text. Duplicate rows each vote, and a single page must fit in a task.
    """
    outlines = materialize(outline_pages(pages))
    return extract_from_outlines(outlines, select_content_paths(outlines, min_votes))
