SELECT workbook, (row_number() OVER (PARTITION BY workbook ORDER BY errors DESC, first_index_row))::INT AS error_rank,
       reason, errors, first_index_row
FROM error_histogram QUALIFY error_rank <= 5
