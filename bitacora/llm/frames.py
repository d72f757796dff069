"""Column expressions and joins shared by the corpus operators. None of them runs Python on executors."""

import string
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    isnull,
    lit,
    regexp_count,
    struct,
    translate,
    xxhash64,
)

from bitacora.functions.base import ColumnOrName, as_column
from bitacora.operators.salting import SALT, with_salt
from bitacora.session import get_partition_count

WHITESPACE = " \t\n\x0b\x0c\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def null_to_empty(text: ColumnOrName) -> Column:
    """Cast to string and replace null with the empty string."""
    return coalesce(as_column(text).cast("string"), lit(""))


def word_count(text: ColumnOrName) -> Column:
    """Count the words delimited by ASCII whitespace. Returns 0 for null."""
    return regexp_count(null_to_empty(text), lit(WORD_PATTERN)).cast("long")


def ascii_lower(text: ColumnOrName) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(
        null_to_empty(text), string.ascii_uppercase, string.ascii_lowercase
    )


def document_key() -> Column:
    """Build the key that identifies and sorts documents: ``doc_id`` (nulls last), then a hash of ``text``.

    The key is never null. Rows with the same id and text are treated as the same document.
    """
    return struct(
        isnull("doc_id").alias("no_id"),
        "doc_id",
        xxhash64(null_to_empty("text")).alias("text_hash"),
    )


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct_expr: Column) -> DataFrame:
    """Add the fields of a struct as top-level columns, evaluating the struct only once."""
    name = unique_column_name(df, "result")
    struct_df = df.withColumn(name, struct_expr)
    return struct_df.withColumns(
        {
            field: struct_df[name][field]
            for field in struct_df.schema[name].dataType.names
        }
    ).drop(name)


def with_group_aggregate(
    df: DataFrame,
    key: str,
    output_col: str,
    agg_func: Callable[[Column], Column],
    value: Column,
    salt_by: Sequence[str],
) -> DataFrame:
    """Add the group's sum, minimum or maximum of ``value`` to every row, using salting to avoid skew.

    Groups are pre-aggregated by salt, so each window holds at most one row per salt. Keys must not be null.
    """
    salted = with_salt(df, salt_by, get_partition_count(df.sparkSession))
    partial_aggs = salted.groupBy(key, SALT).agg(agg_func(value).alias(output_col))
    final_aggs = partial_aggs.withColumn(
        output_col, agg_func(col(output_col)).over(Window.partitionBy(key))
    )
    return salted.join(final_aggs, [key, SALT]).drop(SALT)
