WITH judged AS (
    SELECT *, count(cell(cells[1])) FILTER (row_no > 1) OVER (PARTITION BY workbook, sheet_idx) = 0 AS lead_dropped
    FROM sheet_rows
)
SELECT workbook, sheet_idx, row_no, lead_dropped, len(if(lead_dropped, cells[2:], cells))::INT AS width,
       cells[if(lead_dropped, 2, 1)] AS first_cell
FROM judged
