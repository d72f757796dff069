WITH planned_devices AS (
    SELECT site, coalesce(servicio, '') AS servicio, categoria, estado = 'REALIZADO' AS done,
           EXISTS (SELECT 1 FROM preventive_days v
                   WHERE v.site = p.site AND v.serie = p.serie AND year(visited_on) = 2025) AS visited
    FROM plan_upsert p
)
SELECT site, servicio, categoria, count(*) AS planned, count(*) FILTER (done) AS reported_done,
       count(*) FILTER (visited) AS evidenced, count(*) FILTER (done AND NOT visited) AS done_without_evidence,
       evidenced / planned AS compliance
FROM planned_devices GROUP BY site, servicio, categoria
