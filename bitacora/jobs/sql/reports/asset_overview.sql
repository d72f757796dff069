WITH activity AS (
    SELECT site, serie, count(DISTINCT id_unico) AS events,
           count(DISTINCT id_unico) FILTER (source = 'ot2025_raw') AS work_orders, max(fecha) AS last_event,
           max(fecha) FILTER (normalized(tipo) = 'MANTENIMIENTO_PREVENTIVO') AS last_preventive
    FROM equipment_ledger GROUP BY ALL
), risks AS (
    SELECT site, serie, count(*) AS entries, first(normalized(criticidad) ORDER BY fecha DESC, row_id DESC) AS rating
    FROM risk_register GROUP BY ALL
)
SELECT site, serie, equipo, marca, modelo, recinto_sector, categoria, estado AS plan_estado,
       coalesce(events, 0) AS events, coalesce(work_orders, 0) AS work_orders, last_event, last_preventive,
       coalesce(entries, 0) AS risk_entries, rating AS criticidad
FROM inventory_upsert
LEFT JOIN plan_upsert USING (site, serie)
LEFT JOIN activity USING (site, serie)
LEFT JOIN risks USING (site, serie)
