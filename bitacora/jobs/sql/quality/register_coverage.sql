WITH entries AS (
    SELECT 1 AS register, site, serie, '' AS code FROM asset_inventory
    UNION ALL SELECT 2, site, serie, standardized(nic) FROM maintenance_plan
    UNION ALL SELECT 3, site, serie, standardized(nic) FROM high_index_plan
    UNION ALL SELECT 4, workbook, serie, nic_key FROM asset_index
)
SELECT site, serie, bool_or(register = 1) AS in_inventory, bool_or(register = 2) AS in_plan,
       bool_or(register = 3) AS in_high_index_plan, bool_or(register = 4) AS in_workbook_index,
       count(DISTINCT code) FILTER (valid_nic(code)) AS nic_count,
       CASE WHEN nic_count = 1 THEN min(code) FILTER (valid_nic(code)) END AS nic_key
FROM entries WHERE serie <> '' GROUP BY site, serie
