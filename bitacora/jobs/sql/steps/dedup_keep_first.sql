SELECT * FROM listed_visits
QUALIFY row_number() OVER (PARTITION BY workbook, nic, fecha_text, reporte ORDER BY index_row, row_no) = 1
