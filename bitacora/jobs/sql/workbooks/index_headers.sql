-- Each workbook's index sheet with its normalized header and its last row.
SELECT workbook, sheet_idx, max(row_no) AS last_row,
       coalesce(max(list_transform(cells, lambda c: normalized(c))) FILTER (row_no = 6), []) AS header
FROM sheet_catalog JOIN sheet_rows USING (workbook, sheet_idx)
WHERE chosen AND sheet_key = 'EQUIPOSCRITICOS2019'
GROUP BY ALL
