SELECT workbook, row_number() OVER (PARTITION BY workbook ORDER BY index_row) AS entry_no, index_row, message
FROM asset_outcomes WHERE message IS NOT NULL
