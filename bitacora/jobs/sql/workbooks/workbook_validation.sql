WITH checked AS (
    SELECT *, list_filter(['EQUIPO', 'NIC', 'SERIE'], lambda name: NOT list_contains(header, name)) AS lacking
    FROM (SELECT workbook, bool_or(read_error IS NULL) AS readable FROM sheet_catalog GROUP BY ALL)
    LEFT JOIN index_headers USING (workbook)
)
SELECT workbook,
       CASE WHEN NOT readable THEN 'unreadable' WHEN sheet_idx IS NULL THEN 'no_index'
            WHEN last_row < 6 THEN 'too_short' WHEN len(lacking) > 0 THEN 'missing_columns' ELSE 'ok' END AS status,
       sheet_idx AS index_sheet_idx,
       CASE WHEN status = 'missing_columns' THEN array_to_string(lacking, ',') END AS missing_columns
FROM checked
