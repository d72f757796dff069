WITH repaired AS (
    SELECT site, serie, equipo, count(DISTINCT id_unico) AS repairs, max(e.fecha) AS last_repair
    FROM inventory_upsert JOIN work_order_events e USING (site, serie) GROUP BY ALL
)
SELECT site, (row_number() OVER (PARTITION BY site ORDER BY repairs DESC, serie))::INT AS repair_rank, serie,
       equipo, repairs, last_repair, repairs / sum(repairs) OVER (PARTITION BY site) AS site_share
FROM repaired QUALIFY repair_rank <= 10
