"""Expected results for CSV uploads, computed with Python's CSV reader and the reference cleaning queries."""

import csv
import io
from collections import Counter

from bitacora.sources.templates import RISKS, TEMPLATES
from tests.support.landed import land
from tests.support.stated import SqlReference

CLEANING_JOB_BY_TABLE = {
    "pmp2025_raw": "maintenance_plan",
    "pmp_im_raw": "high_index_plan",
    "ae_raw": "delivery_events",
    "ap_raw": "loan_events",
    "cs_raw": "service_dispatch_events",
    "catastro_raw": "asset_inventory",
    "ot2025_raw": "work_order_events",
    "hdv_im_raw": "high_index_history",
    "amfe_raw": "risk_register",
}


def reference_read_csv(content):
    """Parse bytes with Python's CSV reader and return ``(header, records)``, or None if not valid UTF-8."""
    try:
        text = content.decode("utf-8-sig")
    except UnicodeDecodeError:
        return None
    header, *records = [
        row for row in csv.reader(io.StringIO(text, newline="")) if row
    ] or [[]]
    return header, records


def raw_rows(template, header, records):
    column_indexes = {
        name: header.index(label)
        for name, label in template.headers.items()
        if label in header
    }
    return [
        {name: row[index] for name, index in column_indexes.items() if index < len(row)}
        for row in records
    ]


def reference_file_status(template, content):
    """Return a file's expected status and record count."""
    if content is None or not reference_read_csv(content):
        return "missing" if content is None else "unreadable", 0
    header, records = reference_read_csv(content)
    has_required_columns = all(
        field.header in header for field in template.fields if field.required
    )
    return ("ok" if has_required_columns else "failed") if records else "empty", len(
        records
    )


def reference_upload_report(files, scratch_dir):
    """Return the expected ``(site, source, status, rows_in, rows_out)`` rows for a path-to-content mapping."""
    report = []
    tables = {template.table: [] for template in TEMPLATES}
    rows_out = Counter()
    for site in {path.split("/")[0] for path in files if "/" in path}:
        for template in TEMPLATES:
            content = files.get(f"{site}/{template.table}.csv")
            report.append(
                (site, template.table, *reference_file_status(template, content))
            )
            if report[-1][2] != "ok":
                continue
            header, records = reference_read_csv(content)
            if template == RISKS and "Fecha" not in header:
                rows_out[site, template.table] = len(records)
            else:
                tables[template.table] += [
                    row | {"site": site} for row in raw_rows(template, header, records)
                ]
    reference = SqlReference(land(scratch_dir, **tables))
    rows_out.update(
        (row["site"], table)
        for table, name in CLEANING_JOB_BY_TABLE.items()
        for row in reference.records(name)
    )
    return [(*entry, rows_out[entry[:2]]) for entry in report]
