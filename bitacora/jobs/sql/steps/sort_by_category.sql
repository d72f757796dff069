SELECT * FROM workbook_history ORDER BY workbook, tipo_rank, index_row, row_no
