-- Every accepted index row paired with every visit on its sheet.
SELECT workbook, sheet_idx, row_no, index_row, nic_key AS nic, serie, fecha_text, tipo, reporte, documento
FROM asset_outcomes
JOIN asset_index USING (workbook, index_row)
JOIN extract_sheet_events USING (workbook, sheet_idx)
WHERE status = 'ok'
