WITH days AS (
    SELECT site, serie, fecha::DATE AS event_day,
           count(*) FILTER (source = 'sheet_rows') AS workbook_rows,
           count(*) FILTER (source = 'hdv_im_raw') AS flat_rows,
           list_sort(list(DISTINCT as_label(tipo)) FILTER (source = 'sheet_rows')) AS workbook_kinds,
           list_sort(list(DISTINCT as_label(tipo)) FILTER (source = 'hdv_im_raw')) AS flat_kinds
    FROM union_histories WHERE serie <> '' GROUP BY ALL
), shared AS (
    SELECT site, serie FROM union_histories GROUP BY ALL HAVING count(DISTINCT source) = 2
)
SELECT site, serie, event_day, workbook_rows, flat_rows,
       CASE WHEN flat_rows = 0 THEN 'workbook_only' WHEN workbook_rows = 0 THEN 'flat_only'
            WHEN workbook_kinds = flat_kinds THEN 'agree' ELSE 'type_differs' END AS status
FROM days JOIN shared USING (site, serie)
