SELECT workbook, index_row, row_no, fecha, tipo, reporte, documento, nic, serie,
       event_id(fecha, serie, documento, tipo) AS id_unico,
       CASE tipo WHEN 'MANTENIMIENTO_PREVENTIVO' THEN 1 WHEN 'MANTENIMIENTO_CORRECTIVO' THEN 2 ELSE 3 END AS tipo_rank
FROM (SELECT *, parsed_date(fecha_text) AS fecha FROM dedup_keep_first)
WHERE fecha IS NOT NULL
