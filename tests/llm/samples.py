"""Small test corpora. All texts are synthetic."""

import random
import re
import string

import duckdb
import pyarrow.parquet as pq
from pyspark.sql.functions import lit

from tests.support.frames import make_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string"
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "one",
    "ÉCOLE İß \u212a\xa0x\u2003y 🦜",
    "a\x00b\x1cc\x85d",
    "Two\x0bWORDS\x0c",
]
# Names the operators use for output or intermediate columns, plus some that need quoting.
CLASHING_NAMES = [
    "doc",
    "row",
    "key",
    "size",
    "lot",
    "label",
    "Score",
    "fingerprint",
    "weight",
    "root",
    "node",
    "count",
    "col",
    "numbers",
    "target",
    "_salt",
    "_result",
    "_plan",
    "_repeats",
    "_rank",
    "a.b",
    "back`tick",
]


def prose(seed, num_words, alphabet="abcdefghij"):
    """Generate a text of ``num_words`` random words."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 7))) for _ in range(num_words)
    )


def documents(spark, rows):
    """Create a multi-partition DataFrame from ``(doc_id, text[, lang[, source]])`` rows."""
    return make_df(spark, DOCUMENTS_SCHEMA, rows).repartition(3)


def with_clashing_columns(df):
    """Add a string column for each of ``CLASHING_NAMES``, with the column name as its value."""
    return df.withColumns({name: lit(name) for name in CLASHING_NAMES})


def assert_extra_columns_preserved(row, replaced=()):
    assert all(row[name] == name for name in CLASHING_NAMES if name not in replaced)


def lower(text):
    return (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", lower(text))


def shingles(text, width):
    tokens = words(text)
    return [
        " ".join(tokens[start : start + width])
        for start in range(max(len(tokens) - width, 0) + bool(tokens))
    ]


def min_reachable_nodes(nodes, edges):
    """Map each node to the smallest node in its connected component."""
    labels = {node: node for node in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in edges:
            if labels[a] != labels[b]:
                labels[a] = labels[b] = min(labels[a], labels[b])
                changed = True
    return labels


def stored_rows(data_dir, table="documents"):
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def run_duckdb_query(data_dir, table, sql):
    """Run a DuckDB query against a Parquet table in ``data_dir`` and return an Arrow table."""
    connection = duckdb.connect()
    connection.execute(f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'")
    return connection.sql(sql).to_arrow_table()
