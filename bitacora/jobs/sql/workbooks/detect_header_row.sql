WITH headers AS (
    SELECT workbook, sheet_idx, min(row_no) AS header_row, arg_min(list_position(cells, 'FECHA'), row_no) AS date_col
    FROM sheet_rows h
    WHERE row_no BETWEEN 7 AND 12 AND list_contains(cells, 'FECHA')
      AND len(list_filter(cells, lambda c: regexp_matches(upper(c), 'MC|MP'))) > 0
      AND EXISTS (
          SELECT 1 FROM sheet_rows r
          WHERE r.workbook = h.workbook AND r.sheet_idx = h.sheet_idx AND r.row_no > h.row_no
            AND cell(r.cells[list_position(h.cells, 'FECHA')]) IS NOT NULL)
    GROUP BY ALL
), leads AS (
    SELECT workbook, sheet_idx, count(cell(cells[1])) FILTER (row_no > 1) = 0 AS lead_dropped
    FROM sheet_rows GROUP BY ALL
)
SELECT workbook, sheet_idx, lead_dropped, header_row, date_col
FROM sheet_catalog JOIN leads USING (workbook, sheet_idx) LEFT JOIN headers USING (workbook, sheet_idx)
WHERE read_error IS NULL
