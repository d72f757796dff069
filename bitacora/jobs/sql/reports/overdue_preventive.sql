WITH planned AS (
    SELECT site, serie,
           CASE frecuencia WHEN 'MENSUAL' THEN 1 WHEN 'TRIMESTRAL' THEN 3 WHEN 'CUATRIMESTRAL' THEN 4
                           WHEN 'SEMESTRAL' THEN 6 WHEN 'ANUAL' THEN 12 END AS interval_months,
           (SELECT max(visited_on) FROM preventive_days v
            WHERE v.site = p.site AND v.serie = p.serie AND visited_on <= DATE '2025-12-31') AS last_preventive
    FROM plan_upsert p
)
SELECT *, (last_preventive + to_months(interval_months))::DATE AS due_on,
       CASE WHEN interval_months IS NULL THEN 'unknown_frequency' WHEN last_preventive IS NULL THEN 'never_done'
            WHEN due_on < DATE '2025-12-31' THEN 'overdue' ELSE 'on_time' END AS status,
       (CASE status WHEN 'overdue' THEN DATE '2025-12-31' - due_on WHEN 'on_time' THEN 0 END)::INT AS days_overdue
FROM planned
