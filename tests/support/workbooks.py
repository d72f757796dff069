"""Builders for synthetic maintenance workbooks, as ``sheet_rows`` rows or ``.xlsx`` files.

A workbook is a list of ``(name, sheet)`` pairs. A sheet maps row numbers to cells. It can also be a string:
the read error of a corrupt sheet in ``sheet_rows``, or the raw sheet XML in an ``.xlsx`` file.
"""

import io
import string
import zipfile
from xml.sax.saxutils import escape, quoteattr

HEADER = ["FECHA", "MC", "MP", "ACTIVIDAD", "OBS", "DOCUMENTO"]
_MAIN_NAMESPACE = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_RELATIONSHIPS_NAMESPACE = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)


def index_sheet(*nics):
    """Build an index sheet listing the NICs from row 7, each with serial number ``s<row>``."""
    device_rows = {
        row_no: ["Monitor", nic, f"s{row_no}"] for row_no, nic in enumerate(nics, 7)
    }
    return "Equipos Criticos 2019", {6: ["EQUIPO", "NIC", "SERIE"], **device_rows}


def device_sheet(name, *descriptions):
    """Build a device sheet with one preventive visit per description, dated 5 March 2024, starting at row 9."""
    visits = {
        row_no: ["05/03/2024", None, "X", description]
        for row_no, description in enumerate(descriptions, 9)
    }
    return name, {1: ["HOJA DE VIDA"], 8: HEADER, **visits}


def sheet_rows(workbook, *sheets):
    """Flatten a workbook into ``sheet_rows`` rows."""
    rows = []
    for sheet_idx, (name, sheet) in enumerate(sheets, 1):
        sheet_metadata = {"workbook": workbook, "sheet_idx": sheet_idx, "sheet": name}
        if isinstance(sheet, str) or not sheet:
            rows.append(sheet_metadata | {"row_no": 0, "read_error": sheet or None})
        else:
            rows += [
                sheet_metadata | {"row_no": row_no, "cells": cells}
                for row_no, cells in sheet.items()
            ]
    return rows


def _sheet_xml(sheet):
    def render_row(row_no, cells):
        cell_elements = (
            f'<c r="{letter}{row_no}" t="inlineStr"><is><t>{escape(cell)}</t></is></c>'
            for letter, cell in zip(string.ascii_uppercase, cells)
            if cell
        )
        return f'<row r="{row_no}">{"".join(cell_elements)}</row>'

    body = (
        sheet
        if isinstance(sheet, str)
        else "".join(render_row(*entry) for entry in sheet.items())
    )
    return f'<worksheet xmlns="{_MAIN_NAMESPACE}"><sheetData>{body}</sheetData></worksheet>'


def _relations(*relationships):
    entries = (
        f'<Relationship Id="{rel_id}" Type="{_RELATIONSHIPS_NAMESPACE}/{rel_type}" Target="{path}"/>'
        for rel_id, rel_type, path in relationships
    )
    return f"<Relationships>{''.join(entries)}</Relationships>"


def xlsx_file(*sheets, shared_strings="", styles="", date1904=False):
    """Serialize a workbook to ``.xlsx`` bytes. Worksheet parts are numbered in reverse tab order."""
    part_numbers = range(len(sheets), 0, -1)
    tabs = "".join(
        f'<sheet name={quoteattr(name)} r:id="t{n}"/>'
        for n, (name, _) in zip(part_numbers, sheets)
    )
    parts = {
        "_rels/.rels": _relations(("main", "officeDocument", "xl/workbook.xml")),
        "xl/workbook.xml": (
            f'<workbook xmlns="{_MAIN_NAMESPACE}" xmlns:r="{_RELATIONSHIPS_NAMESPACE}"><workbookPr date1904="{int(date1904)}"/>'
            f"<sheets>{tabs}</sheets></workbook>"
        ),
        "xl/_rels/workbook.xml.rels": _relations(
            ("strings", "sharedStrings", "/xl/sharedStrings.xml"),
            ("styles", "styles", "styles.xml"),
            *((f"t{n}", "worksheet", f"worksheets/sheet{n}.xml") for n in part_numbers),
        ),
        "xl/sharedStrings.xml": f'<sst xmlns="{_MAIN_NAMESPACE}">{shared_strings}</sst>',
        "xl/styles.xml": f'<styleSheet xmlns="{_MAIN_NAMESPACE}">{styles}</styleSheet>',
        **{
            f"xl/worksheets/sheet{n}.xml": _sheet_xml(sheet)
            for n, (_, sheet) in zip(part_numbers, sheets)
        },
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for path, xml in parts.items():
            archive.writestr(path, xml)
    return buffer.getvalue()
