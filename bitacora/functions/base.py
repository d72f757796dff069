"""Small helpers shared by the column expressions."""

import json
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, col, from_json, lit, transform

ColumnOrName = Column | str


def quoted(name: str) -> str:
    """Quote a column name with backticks, so that dots and backticks in a raw header are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def as_column(value: ColumnOrName) -> Column:
    """Return a Column unchanged, or resolve a string as an exact column name."""
    return col(quoted(value)) if isinstance(value, str) else value


def nested_literal(value: object, data_type: str = "array<string>") -> Column:
    """Build a nested literal of the given type.

    ``F.lit`` makes one JVM call per element; this passes the whole value at once and is constant-folded
    to the same literal.
    """
    return from_json(lit(json.dumps(value)), data_type)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once per row.

    A plain column expression is inlined at every use, and inside a lambda is evaluated once per array element.
    """
    return transform(array(value), lambda bound: body(bound))[0]
