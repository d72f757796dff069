WITH visits AS (
    SELECT site, serie, fecha::DATE AS visited_on, regexp_extract(normalized(documento), '^OT ([0-9]+)$', 1) AS ot
    FROM equipment_ledger WHERE source IN ('hdv_im_raw', 'sheet_rows') AND serie <> ''
), citations AS (
    SELECT site, serie, ot, list(visited_on) AS visit_days FROM visits WHERE ot <> '' GROUP BY ALL
), named AS (
    SELECT DISTINCT site, serie, ot, true AS is_named
    FROM (SELECT site, ot, unnest(serial_tokens(identificacion_equipo)) AS serie FROM work_order_upsert)
    SEMI JOIN visits USING (site, serie)
)
SELECT site, serie, ot, list_min(visit_days) AS visit_day, closed,
       CASE WHEN visit_days IS NULL THEN 'not_cited' WHEN row_id IS NULL THEN 'no_order'
            WHEN is_named IS NULL THEN 'other_device' WHEN closed IS NULL THEN 'still_open'
            WHEN list_contains(visit_days, closed) THEN 'agree' ELSE 'date_differs' END AS status
FROM (SELECT * FROM citations FULL JOIN named USING (site, serie, ot)) LEFT JOIN work_order_upsert USING (site, ot)
WHERE visit_days IS NOT NULL OR closed IS NOT NULL
