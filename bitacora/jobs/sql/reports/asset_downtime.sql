WITH named AS (
    SELECT site, ot, opened, closed, unnest(serial_tokens(identificacion_equipo)) AS serie
    FROM work_order_upsert WHERE repair_days IS NOT NULL
), down AS (
    SELECT site, serie, ot,
           unnest(generate_series(greatest(opened - DATE '2025-01-01', 0), least(closed - DATE '2025-01-01', 364)))
               AS day_no
    FROM named
), runs AS (
    SELECT *, day_no - dense_rank() OVER (PARTITION BY site, serie ORDER BY day_no) AS run FROM down
), lengths AS (
    SELECT *, count(DISTINCT day_no) OVER (PARTITION BY site, serie, run) AS run_days FROM runs
)
SELECT site, serie, count(DISTINCT ot) AS repair_orders, count(DISTINCT day_no)::INT AS down_days,
       coalesce(max(run_days), 0)::INT AS longest_outage, 1 - count(DISTINCT day_no) / 365 AS availability
FROM inventory_upsert LEFT JOIN lengths USING (site, serie)
GROUP BY ALL
