"""Helpers for building small DataFrames and comparing results as plain Python values."""

import csv
from collections import Counter
from pathlib import Path

import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def make_df(spark, schema, rows):
    """Create a DataFrame from a DDL schema string and row tuples."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
        )
    )


def evaluate_on_texts(spark, column_fn, texts):
    """Evaluate a column expression on each text and return the results in input order."""
    result_df = make_df(spark, "text string", [(text,) for text in texts]).select(
        column_fn("text")
    )
    return result_df.toArrow().column(0).to_pylist()


def records(df):
    """Collect the rows as a list of dicts."""
    return df.toArrow().to_pylist()


def row_multiset(df, *columns):
    """Collect the rows as a multiset of tuples, optionally selecting only the given columns."""
    return Counter(
        tuple(row.values()) for row in records(df.select(*columns) if columns else df)
    )


def assert_rows(df, expected):
    """Assert that the DataFrame contains exactly the expected tuples, in any order."""
    assert row_multiset(df) == Counter(expected)


def _normalize_rows(table):
    columns = (table[name].to_pylist() for name in sorted(table.column_names))
    return Counter(
        tuple(round(v, 9) if isinstance(v, float) else v for v in row)
        for row in zip(*columns)
    )


def assert_same_tables(actual, expected):
    """Assert that two Arrow tables match, ignoring row and column order and rounding floats to 9 decimal places."""
    assert sorted(actual.column_names) == sorted(expected.column_names)
    actual = _normalize_rows(actual)
    expected = _normalize_rows(expected)
    assert (list(actual - expected)[:3], list(expected - actual)[:3]) == ([], [])


def part_files(output_dir):
    """Recursively list the part files under an output directory, sorted by path."""
    return sorted(Path(output_dir).rglob("part-*"))


def read_output(output_dir):
    """Read CSV part files with Python's ``csv`` module and return the shared header and the data rows."""
    headers, rows = set(), []
    for path in part_files(output_dir):
        with path.open(encoding="utf-8", newline="") as file:
            header, *data_rows = csv.reader(file)
        headers.add(tuple(header))
        rows += data_rows
    assert len(headers) == 1
    return list(headers.pop()), rows
