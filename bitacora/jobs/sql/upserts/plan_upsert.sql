WITH entries AS (
    SELECT 'pmp2025_raw' AS source, 1 AS priority, loaded_at, p.*
    FROM maintenance_plan p JOIN pmp2025_raw USING (row_id)
    UNION ALL
    SELECT 'pmp_im_raw', 2, loaded_at, p.* FROM high_index_plan p JOIN pmp_im_raw USING (row_id)
)
SELECT site, serie, source, row_id, nic, categoria, servicio, frecuencia, mantenimiento, proveedor, fp, estado,
       count(DISTINCT source) OVER (PARTITION BY site, serie) = 2 AS in_both_plans
FROM entries WHERE serie <> ''
QUALIFY row_number() OVER (PARTITION BY site, serie ORDER BY loaded_at DESC, priority, row_id DESC) = 1
