WITH charged AS (
    SELECT DISTINCT site, serie, max(visited_on) AS visited_on, true AS failed
    FROM repair_dates JOIN preventive_days USING (site, serie)
    WHERE repaired_on - preventive_days.visited_on BETWEEN 1 AND 30
    GROUP BY site, serie, repaired_on
)
SELECT coalesce(mantenimiento, '') AS mantenimiento, coalesce(proveedor, '') AS proveedor,
       count(DISTINCT [site, serie]) AS devices, count(visited_on) AS visits, count(failed) AS visits_with_failure,
       count(failed) / nullif(count(visited_on), 0) AS failure_rate
FROM plan_upsert LEFT JOIN preventive_days USING (site, serie) LEFT JOIN charged USING (site, serie, visited_on)
GROUP BY ALL
