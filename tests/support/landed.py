"""Helpers for writing synthetic landing tables and files for tests."""

import csv
import io
import random
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from bitacora.sources.templates import TEMPLATES

DEFAULT_LOADED_AT = datetime(2025, 6, 1)
_TEXT = pa.string()
_NUMBER = pa.int64()
_MOMENT = pa.timestamp("us")
_CELLS = pa.list_(pa.string())
_LINEAGE = {"row_id": _NUMBER, "site": _TEXT, "loaded_at": _MOMENT}
COLUMNS = {
    **{
        template.table: _LINEAGE | dict.fromkeys(template.names, _TEXT)
        for template in TEMPLATES
    },
    "sheet_rows": dict(
        workbook=_TEXT,
        sheet_idx=_NUMBER,
        sheet=_TEXT,
        row_no=_NUMBER,
        cells=_CELLS,
        read_error=_TEXT,
    ),
    "online_rows": dict(site=_TEXT, sheet=_TEXT, row_no=_NUMBER, cells=_CELLS),
    "source_files": dict(file_path=_TEXT, modified_at=_MOMENT, file_bytes=pa.binary()),
}

# Synthetic cell values, deliberately malformed.
EDGE_CASE_CELLS = [
    None,
    None,
    "",
    " ",
    "\t\xa0",
    "NA",
    "na",
    "nan",
    "/",
    ".",
    "x",
    "FECHA",
    "MC",
    "NIC",
    "straße 123",
    "a\r\nb",
    '"a", \\b',
    "123:456//789/0.",
    "000",
    "9e18",
    "1e19",
    "31/12/2261",
    "1/1/1678",
    "8/9/2024 0:30",
    "31/02/2025",
    "OT 1001",
    "UCI A UCI",
    " A ",
    "e\u0301",
    "\U0001f50b 123",
    "\uff5e 123",
]


def write_rows(path, table, rows):
    """Write a table's rows to one Parquet file, with defaults for ``row_id``, ``site`` and ``loaded_at``."""
    records = [
        {"row_id": row_id, "site": "h1", "loaded_at": DEFAULT_LOADED_AT} | row
        for row_id, row in enumerate(rows, 1)
    ]
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, pa.schema(COLUMNS[table])), path)


def land(data_dir, **tables):
    """Write every landing table, leaving unspecified tables empty, and return the directory path."""
    for table in COLUMNS:
        write_rows(Path(data_dir) / f"{table}.parquet", table, tables.get(table, []))
    return str(data_dir)


def read_rows(data_dir, table):
    """Read a landing table as a list of dicts."""
    return pq.read_table(Path(data_dir) / f"{table}.parquet").to_pylist()


def upload(path, content, modified_at=DEFAULT_LOADED_AT):
    """Build a ``source_files`` row for an uploaded file."""
    content = content.encode() if isinstance(content, str) else content
    return {"file_path": path, "modified_at": modified_at, "file_bytes": content}


def csv_text(*rows):
    """Serialize rows to a string with Python's CSV writer."""
    buffer = io.StringIO()
    csv.writer(buffer).writerows(rows)
    return buffer.getvalue()


def write_dirty_copy(source_dir, target_dir, seed=0):
    """Copy the tables, corrupting about 10% of raw cells, duplicating rows and skewing a third onto one key."""
    rng = random.Random(seed)

    def maybe_corrupt(cell, probability=0.1):
        return rng.choice(EDGE_CASE_CELLS) if rng.random() < probability else cell

    def corrupt_grid(table):
        rows = read_rows(source_dir, table)
        return [
            row
            | {
                "cells": row["cells"]
                and [maybe_corrupt(cell, 0.03) for cell in row["cells"]]
            }
            for row in rows
        ]

    tables = {table: corrupt_grid(table) for table in ("sheet_rows", "online_rows")}
    for row in rng.sample(tables["sheet_rows"], 30):
        row.update(
            rng.choice(
                [
                    {"sheet": None},
                    {"sheet": "other"},
                    {"cells": None},
                    {"read_error": "cut: short"},
                ]
            )
        )
    for row in rng.sample(tables["online_rows"], 10):
        row["cells"] = rng.choice([None, []])
    for template in TEMPLATES:
        rows = read_rows(source_dir, template.table)
        hot_key = {"site": "hosp_00000", template.raw_name("serie"): "777000"}
        rows = [
            row | hot_key if rng.random() < 1 / 3 else row
            for row in rows + rng.choices(rows, k=len(rows))
        ]
        tables[template.table] = [
            row
            | {name: maybe_corrupt(row[name]) for name in template.names}
            | {"row_id": row_id}
            for row_id, row in zip(rng.sample(range(-99, len(rows)), len(rows)), rows)
        ]
    return land(
        target_dir, source_files=read_rows(source_dir, "source_files"), **tables
    )


def corrupt_parquet_page(path, column):
    """Rewrite a file with two rows per row group and corrupt one column's last page. The footer stays valid."""
    pq.write_table(pq.read_table(path), path, row_group_size=2, use_dictionary=False)
    metadata = pq.read_metadata(path)
    row_group = metadata.row_group(metadata.num_row_groups - 1)
    chunk = next(
        c
        for c in map(row_group.column, range(row_group.num_columns))
        if c.path_in_schema.split(".")[0] == column
    )
    with open(path, "r+b") as file:
        file.seek(chunk.data_page_offset)
        file.write(b"\xff" * chunk.total_compressed_size)


def write_files(base_dir, files):
    """Write files under a directory. An integer value creates a sparse file of that many bytes."""
    for name, content in files.items():
        path = Path(base_dir) / name
        path.parent.mkdir(parents=True, exist_ok=True)
        with path.open("wb") as file:
            if isinstance(content, int):
                file.truncate(content)
            else:
                file.write(content.encode() if isinstance(content, str) else content)
    return str(base_dir)
