"""Schema transformations. Column names are matched exactly, including accents and whitespace."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from bitacora.functions.base import quoted
from bitacora.functions.text import WHITESPACE


class MissingColumnsError(ValueError):
    """Raised when a table is missing required columns."""

    def __init__(self, table: str, columns: Sequence[str]):
        super().__init__(
            f"{table} lacks the required columns {', '.join(map(repr, columns))}"
        )
        self.table = table
        self.columns = list(columns)


def require_columns(
    df: DataFrame, required: Iterable[str], table: str = "the table"
) -> DataFrame:
    """Return ``df`` unchanged, or raise :class:`MissingColumnsError` listing all missing columns."""
    missing = [name for name in required if name not in df.columns]
    if missing:
        raise MissingColumnsError(table, missing)
    return df


def present_columns(df: DataFrame, names: Iterable[str]) -> list[str]:
    """Return the column names that exist in ``df``, in the order given."""
    return [name for name in names if name in df.columns]


def select_present(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Select the listed columns that exist, in the order given."""
    return df.selectExpr(*map(quoted, present_columns(df, names)))


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename columns simultaneously, so names can be swapped. Missing columns are ignored."""
    return df.toDF(*(mapping.get(name, name) for name in df.columns))


def add_constant_columns(df: DataFrame, values: Mapping[str, object]) -> DataFrame:
    """Add a literal column for each entry in ``values``."""
    return (
        df.withColumns({name: lit(value) for name, value in values.items()})
        if values
        else df
    )


def add_missing_columns(df: DataFrame, defaults: Mapping[str, object]) -> DataFrame:
    """Add missing columns with their default values. Nulls in existing columns are not filled."""
    return add_constant_columns(
        df, {name: value for name, value in defaults.items() if name not in df.columns}
    )


def normalize_headers(df: DataFrame, trim: bool = True) -> DataFrame:
    """Uppercase the column names and, if ``trim`` is set, strip surrounding whitespace."""
    return df.toDF(
        *((name.strip(WHITESPACE) if trim else name).upper() for name in df.columns)
    )


def select_by_position(df: DataFrame, positions: Mapping[str, int]) -> DataFrame:
    """Select and rename columns by zero-based position. Supports duplicate column names."""
    indexed_df = df.toDF(*(f"c{position}" for position in range(len(df.columns))))
    return indexed_df.selectExpr(
        *(f"c{position}" for position in positions.values())
    ).toDF(*positions)


def drop_duplicate_columns(df: DataFrame) -> DataFrame:
    """Deduplicate columns by name, keeping the first occurrence."""
    names = df.columns
    return select_by_position(df, {name: names.index(name) for name in names})


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicate rows and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_source(dfs_by_source: Mapping[str, DataFrame]) -> DataFrame:
    """Union DataFrames by column name, recording each one's name in a ``source`` column."""
    return union_by_name(
        add_constant_columns(df, {"source": name}) for name, df in dfs_by_source.items()
    )
