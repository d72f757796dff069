SELECT workbook, sheet_idx, row_no, fecha_text, tipo, reporte, documento
FROM visit_cells
JOIN classify_flags USING (workbook, sheet_idx, row_no)
JOIN append_notes USING (workbook, sheet_idx, row_no)
