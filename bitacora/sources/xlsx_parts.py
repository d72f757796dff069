"""Parse a single ``.xlsx`` file into rows of text inside a Spark task.

This module is pickled by value and sent to the executors, so it must not import the rest of the package.
"""

import io
import posixpath
import re
import zipfile
import zlib
from collections.abc import Collection, Iterable, Iterator
from datetime import datetime, timedelta
from decimal import Decimal
from itertools import islice, pairwise
from xml.etree.ElementTree import Element, ParseError, fromstring, iterparse

import pyarrow as pa

ROW_SCHEMA = pa.schema(
    {
        "workbook": pa.string(),
        "sheet_idx": pa.int64(),
        "sheet": pa.string(),
        "row_no": pa.int64(),
        "cells": pa.list_(pa.string()),
        "read_error": pa.string(),
    }
)
SPLIT_SCHEMA = pa.schema(
    {
        "file_path": pa.string(),
        "pieces": pa.map_(pa.int64(), pa.binary()),
        "share": pa.int32(),
        "shares": pa.int32(),
    }
)
ROWS_PER_BATCH = 10_000
MAX_COLUMNS = 16_384
# Uncompressed size limits for, in order: a part parsed without streaming, a sheet whose rows are buffered until all
# are validated, and any other part that a task must always hold in memory, such as the shared strings.
SMALL_PART_BYTES = 1 << 20
MAX_BUFFERED_SHEET_BYTES = 32 << 20
MAX_BUFFERED_PART_BYTES = 512 << 20

# Built-in date and time number formats (ECMA-376, part 1, 18.8.30).
_DATE_FORMAT_IDS = {*range(14, 23), *range(27, 37), *range(45, 48), *range(50, 59)}
# Parts of a custom format that don't format the number: quoted text, escapes, colours and locales.
_FORMAT_LITERAL_PATTERN = re.compile(r'"[^"]*"|[\\_*].|\[[^\]]*\]')
# Control characters, and underscores that would otherwise start an escape sequence, are stored as _xHHHH_.
_ESCAPED_CHARACTER = re.compile("_x(00[01][0-9A-Fa-f]|005[Ff])_")
_MARKER_ROWS = ((0, None),)
# Exceptions raised when reading a truncated, encrypted or otherwise malformed file.
_CORRUPT_FILE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    ParseError,
    ArithmeticError,
    EOFError,
    LookupError,
    OSError,
    RuntimeError,
    ValueError,
)


def _local_name(element: Element) -> str:
    return element.tag.rpartition("}")[2]


def _parse_rich_text(element: Element) -> str:
    """Concatenate and unescape a string's rich text runs, skipping phonetic hints."""
    runs = (
        (child.text if _local_name(child) == "t" else child.findtext("{*}t")) or ""
        for child in element
        if _local_name(child) in ("t", "r")
    )
    return _ESCAPED_CHARACTER.sub(lambda match: chr(int(match[1], 16)), "".join(runs))


def _column_number(letters: str) -> int:
    number = 0
    for letter in letters.upper():
        number = number * 26 + ord(letter) - ord("A") + 1
    if not 1 <= number <= MAX_COLUMNS:
        raise ValueError(f"invalid column {letters!r}")
    return number


def _format_number(raw_value: str) -> str:
    """Format a number as its shortest decimal string, without an exponent or a trailing ``.0``."""
    if raw_value.isdecimal():
        return str(int(raw_value))
    return format(Decimal(repr(float(raw_value) or 0.0)).normalize(), "f")


def _format_timestamp(start: datetime, seconds: float) -> str:
    return (start + timedelta(seconds=seconds + 0.5)).isoformat(" ", "seconds")


def _normalize_sheet_name(name: str) -> str:
    return name.strip().replace(" ", "").upper()


class _Workbook:
    """An open workbook with its string and style tables and the selected sheets (all if none are named) by index."""

    def __init__(self, content: bytes, sheets: Collection[str]):
        self._archive = zipfile.ZipFile(io.BytesIO(content))
        main_part = dict(self._relations("").values()).get(
            "officeDocument", "xl/workbook.xml"
        )
        root = fromstring(self._archive.read(self._fitting(main_part)))
        all_sheets = root.findall("{*}sheets/{*}sheet")
        selected = set(map(_normalize_sheet_name, sheets))
        if not all_sheets:
            raise ValueError("the workbook has no sheets")
        self.tabs = {
            idx: sheet
            for idx, sheet in enumerate(all_sheets, 1)
            if not selected or _normalize_sheet_name(sheet.get("name", "")) in selected
        }
        self._unwanted = [
            sheet for idx, sheet in enumerate(all_sheets, 1) if idx not in self.tabs
        ]
        self._counts_from_1904 = any(
            settings.get("date1904") in ("1", "true")
            for settings in root.findall("{*}workbookPr")
        )
        self._links = self._relations(main_part)
        parts = dict(self._links.values())
        self._strings = [
            _parse_rich_text(item)
            for item in self._elements(self._fitting(parts.get("sharedStrings")), "si")
        ]
        self._date_styles = self._find_date_styles(self._fitting(parts.get("styles")))

    def _fitting(self, part: str | None) -> str | None:
        """Validate a part's uncompressed size and return its name. Even a small file can expand beyond task memory."""
        if (
            part in self._archive.NameToInfo
            and self._archive.getinfo(part).file_size > MAX_BUFFERED_PART_BYTES
        ):
            raise ValueError(f"{part} is too large when unpacked")
        return part

    def _elements(self, part: str | None, tag: str) -> Iterator[Element]:
        """Yield the ``tag`` elements of a part, if it exists. Large parts are streamed, clearing elements after use."""
        if part not in self._archive.NameToInfo:
            return
        if self._archive.getinfo(part).file_size <= SMALL_PART_BYTES:
            root = fromstring(self._archive.read(part))
            yield from root.iter(root.tag.removesuffix(_local_name(root)) + tag)
            return
        with self._archive.open(part) as stream:
            for _, element in iterparse(stream):
                if element.tag.endswith(tag) and _local_name(element) == tag:
                    yield element
                    element.clear()

    def _relations(self, part: str) -> dict[str, tuple[str, str]]:
        """Return the type and target path of each of a part's relationships, keyed by relationship ID."""
        folder, name = posixpath.split(part)
        return {
            rel.attrib["Id"]: (
                posixpath.basename(rel.attrib["Type"]),
                posixpath.normpath(posixpath.join(folder, rel.attrib["Target"])).lstrip(
                    "/"
                ),
            )
            for rel in self._elements(
                posixpath.join(folder, "_rels", f"{name}.rels"), "Relationship"
            )
        }

    def _find_date_styles(self, part: str | None) -> set[str]:
        is_date_format = dict.fromkeys(_DATE_FORMAT_IDS, True)
        for formats in self._elements(part, "numFmts"):
            for custom_format in formats:
                code = _FORMAT_LITERAL_PATTERN.sub(
                    "", custom_format.get("formatCode", "")
                ).split(";")[0]
                is_date_format[int(custom_format.attrib["numFmtId"])] = bool(
                    re.search("[dmyhs]", code, re.IGNORECASE)
                )
        return {
            str(style_idx)
            for styles in self._elements(part, "cellXfs")
            for style_idx, style in enumerate(styles)
            if is_date_format.get(int(style.get("numFmtId", 0)))
        }

    def _date_text(self, raw_value: str) -> str:
        days = float(raw_value)
        if self._counts_from_1904:
            epoch = datetime(1904, 1, 1)
        else:
            # Excel's 1900 date system counts the nonexistent 29 February 1900 as day 60.
            epoch = datetime(1899, 12, 31 if 0 <= days < 60 else 30)
        try:
            return _format_timestamp(epoch, days * 86_400)
        except OverflowError:
            return _format_number(raw_value)

    def _cell_text(self, cell: Element, namespace: str) -> str | None:
        cell_type = cell.get("t", "n")
        if cell_type == "inlineStr":
            return "".join(map(_parse_rich_text, cell.findall(namespace + "is")))
        raw_value = cell.findtext(namespace + "v")
        if not raw_value:
            return None
        if cell_type == "s":
            return self._strings[int(raw_value)]
        if cell_type == "n":
            return (
                self._date_text(raw_value)
                if cell.get("s", "0") in self._date_styles
                else _format_number(raw_value)
            )
        if cell_type == "b":
            return str(raw_value in ("1", "true"))
        if cell_type == "d" and "-" in raw_value:
            return _format_timestamp(
                datetime.fromisoformat(raw_value).replace(tzinfo=None), 0
            )
        return raw_value

    def _part_of(self, sheet: Element) -> str | None:
        rel_id = {
            key.rpartition("}")[2]: value for key, value in sheet.attrib.items()
        }.get("id")
        return self._links[rel_id][1] if rel_id in self._links else None

    def layout(self) -> dict[int, list[int] | None]:
        """Map the byte offset of each ZIP member and the central directory to the selected sheets stored there.

        The value is an empty list for data that all sheets need, and None for an unselected sheet.
        """
        members = self._archive.NameToInfo
        offsets = [
            0,
            self._archive.start_dir,
            *(member.header_offset for member in members.values()),
        ]
        sheets_by_offset = {offset: [] for offset in sorted(offsets)}
        for idx, sheet in enumerate(self.tabs.values()):
            if (part := self._part_of(sheet)) in members:
                sheets_by_offset[members[part].header_offset].append(idx)
        for part in members.keys() & set(map(self._part_of, self._unwanted)):
            sheets_by_offset[members[part].header_offset] = (
                sheets_by_offset[members[part].header_offset] or None
            )
        return {
            offset: sheets
            for offset, sheets in sheets_by_offset.items()
            if 0 <= offset <= self._archive.start_dir
        }

    def _stored_rows(self, part: str) -> Iterator[tuple[int, list[str | None]]]:
        row_no = 0
        for row in self._elements(part, "row"):
            namespace = row.tag.removesuffix("row")
            row_no = int(row.get("r", row_no + 1))
            if not 1 <= row_no < 2**31:
                raise ValueError(f"invalid row number {row_no}")
            values, column = {}, 0
            for cell in row.findall(namespace + "c"):
                cell_ref = cell.get("r")
                column = (
                    _column_number(cell_ref.rstrip("0123456789"))
                    if cell_ref
                    else column + 1
                )
                if text := self._cell_text(cell, namespace):
                    values[column] = text
            if values:
                yield row_no, [
                    values.get(col_no) for col_no in range(1, max(values) + 1)
                ]

    def rows(self, sheet: Element) -> Iterable[tuple[int, list[str | None] | None]]:
        """Return the row number and cells (from column A) of each non-empty row, or a marker row for an empty sheet.

        Rows are deduplicated by row number, keeping the last occurrence. Parse errors are raised before any row is
        returned, so a sheet that is too large to buffer is read twice.
        """
        part = self._archive.getinfo(self._part_of(sheet))
        if part.file_size <= MAX_BUFFERED_SHEET_BYTES:
            return dict(self._stored_rows(part.filename)).items() or _MARKER_ROWS
        max_row_no, last_idx = 0, {}
        for idx, (row_no, _) in enumerate(self._stored_rows(part.filename)):
            if row_no <= max_row_no:
                last_idx[row_no] = idx
            max_row_no = max(max_row_no, row_no)
        second_pass = enumerate(self._stored_rows(part.filename))
        return (
            (row for idx, row in second_pass if last_idx.get(row[0], idx) == idx)
            if max_row_no
            else _MARKER_ROWS
        )


def _error_message(error: Exception) -> str:
    return str(error) or type(error).__name__


def iter_workbook_rows(
    path: str,
    content: bytes | None,
    share: int = 0,
    shares: int = 1,
    sheets: Collection[str] = (),
) -> Iterator[tuple]:
    """Yield the rows of every ``shares``-th selected sheet, starting at zero-based index ``share``.

    An empty or corrupt sheet yields one marker row with row number 0. So does a file that is corrupt, is
    unreadable, or contains none of the ``sheets``.
    """
    try:
        if content is None:
            raise ValueError("the file is too large or could not be read")
        workbook = _Workbook(content, sheets)
    except _CORRUPT_FILE_ERRORS as error:
        if share == 0:
            yield path, 0, None, 0, None, _error_message(error)
        return
    if not workbook.tabs:
        yield path, 0, None, 0, None, None
    for sheet_idx, sheet in islice(workbook.tabs.items(), share, None, shares):
        try:
            rows, read_error = workbook.rows(sheet), None
        except _CORRUPT_FILE_ERRORS as error:
            rows, read_error = _MARKER_ROWS, _error_message(error)
        for row_no, cells in rows:
            yield path, sheet_idx, sheet.get("name"), row_no, cells, read_error


def split_workbook(
    content: bytes | None, bytes_per_share: int, sheets: Collection[str] = ()
) -> list[dict | None]:
    """Group the selected sheets into splits and return the byte segments each split needs, keyed by file offset.

    Every split needs a copy of the parts common to all sheets, such as the shared strings. The number of splits is
    capped so that these copies add at most 50% to the file size.
    """
    if content is None:
        return [None]
    try:
        layout = (
            _Workbook(content, sheets).layout()
            if len(content) > bytes_per_share
            else {0: []}
        )
    except _CORRUPT_FILE_ERRORS:
        layout = {0: []}
    byte_ranges = pairwise([*layout, len(content)])
    segments = {
        start: content[start:stop]
        for start, stop in byte_ranges
        if layout[start] is not None
    }
    common_bytes = sum(
        len(segment) for start, segment in segments.items() if not layout[start]
    )
    total_bytes = sum(map(len, segments.values()))
    num_sheets = sum(len(layout[start]) for start in segments)
    num_splits = min(
        total_bytes // max(bytes_per_share, 2 * common_bytes) + 1, num_sheets or 1
    )
    needed_by = {
        start: {idx % num_splits for idx in layout[start]} or range(num_splits)
        for start in segments
    }
    return [
        {start: segments[start] for start in segments if split in needed_by[start]}
        for split in range(num_splits)
    ]


def share_batches(
    bytes_per_share: int, sheets: Collection[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Convert batches of paths and contents to batches of splits with :func:`split_workbook`, for ``mapInArrow``."""
    for batch in batches:
        uploads = zip(*(column.to_pylist() for column in batch.columns))
        files = (
            (path, split_workbook(content, bytes_per_share, sheets))
            for path, content in uploads
        )
        rows = [
            (path, segments, idx, len(splits))
            for path, splits in files
            for idx, segments in enumerate(splits)
        ]
        yield pa.record_batch(list(zip(*rows)), schema=SPLIT_SCHEMA)


def _reassemble_file(pieces: list[tuple[int, bytes]]) -> bytes:
    """Rebuild a file from byte segments at their original offsets, zero-filling the gaps left by omitted sheets."""
    buffer = io.BytesIO()
    for offset, segment in pieces:
        buffer.seek(offset)
        buffer.write(segment)
    return buffer.getvalue()


def decode_batches(
    sheets: Collection[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Decode batches of splits into batches of sheet rows, for ``mapInArrow``."""
    splits = (
        [value.as_py() for value in split]
        for batch in batches
        for split in zip(*batch.columns)
    )
    files = (
        (path, segments and _reassemble_file(segments), *split_args)
        for path, segments, *split_args in splits
    )
    rows = (row for file in files for row in iter_workbook_rows(*file, sheets))
    while chunk := list(islice(rows, ROWS_PER_BATCH)):
        yield pa.record_batch(list(zip(*chunk)), schema=ROW_SCHEMA)
