SELECT source, site, fecha, tipo, reporte, documento, NULL::VARCHAR AS nic, serie, id_unico FROM flat_events
UNION ALL
SELECT 'sheet_rows', workbook, fecha, tipo, reporte, documento, nic, serie, id_unico FROM workbook_history
