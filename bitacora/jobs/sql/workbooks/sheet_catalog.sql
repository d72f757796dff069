WITH sheets AS (
    SELECT workbook, sheet_idx, sheet, standardized(sheet) AS sheet_key, read_error,
           count(*) FILTER (row_no >= 1) OVER (PARTITION BY workbook, sheet_idx) AS stored_rows
    FROM sheet_rows
    QUALIFY row_number() OVER (PARTITION BY workbook, sheet_idx ORDER BY row_no) = 1
)
SELECT *, sheet_idx IS NOT DISTINCT FROM
          max(sheet_idx) FILTER (read_error IS NULL) OVER (PARTITION BY workbook, sheet_key) AS chosen
FROM sheets
