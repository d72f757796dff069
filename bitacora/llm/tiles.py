"""Partition the pairwise comparisons within each cell into tiles of bounded size."""

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    ceil,
    col,
    concat,
    count,
    count_if,
    greatest,
    inline,
    lit,
    pmod,
    sequence,
    struct,
    transform,
    when,
)

from bitacora.storage import materialize


def group_by_tile(df: DataFrame, block_rows: int) -> GroupedData:
    """Group rows so that each (build row, probe row) pair within a cell occurs in exactly one group.

    ``df`` has ``cell``, ``node`` (unique within its cell) and ``home``, which marks the build side. Every row is on
    the probe side. In an oversized cell, each side is hashed into blocks of about ``block_rows``, and a tile pairs one
    block from each. No group exceeds two blocks, even under heavy skew. Within a tile, ``resident`` and ``probe`` flag
    the rows of its build and probe blocks. The input is evaluated twice, the first time only to count rows.
    """
    count_exprs = {"resident_blocks": count_if("home"), "probe_blocks": count("*")}
    block_counts_df = df.groupBy("cell").agg(
        *(
            ceil(n / block_rows).cast("int").alias(name)
            for name, n in count_exprs.items()
        )
    )
    joined_df = df.join(
        materialize(block_counts_df.filter("probe_blocks > 1")), "cell", "left"
    )

    num_build_blocks, num_probe_blocks = (
        greatest(name, lit(1)) for name in count_exprs
    )
    build_block = pmod(F.hash("node"), num_build_blocks)
    probe_block = pmod(F.hash("node"), num_probe_blocks)

    def make_tile(row: Column, column: Column) -> Column:
        return struct(row.alias("tile_row"), column.alias("tile_column"))

    probe_tiles = transform(
        sequence(lit(0), num_build_blocks - 1), lambda row: make_tile(row, probe_block)
    )
    build_tiles = transform(
        sequence(lit(0), num_probe_blocks - 1),
        lambda column: make_tile(build_block, column),
    )
    combined_tiles = concat(
        probe_tiles, array_remove(build_tiles, make_tile(build_block, probe_block))
    )
    single_tile = array(make_tile(lit(0), lit(0)))
    tiles = (
        when(num_probe_blocks == 1, single_tile)
        .when(col("home"), combined_tiles)
        .otherwise(probe_tiles)
    )
    tiled_df = joined_df.select("*", inline(tiles)).withColumns(
        {
            "resident": col("home") & (col("tile_row") == build_block),
            "probe": col("tile_column") == probe_block,
        }
    )
    return tiled_df.drop(*count_exprs).groupBy("cell", "tile_row", "tile_column")
