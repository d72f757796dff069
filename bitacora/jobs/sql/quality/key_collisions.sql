SELECT site, id_unico, count(*) AS copies, count(DISTINCT source) AS sources,
       count(DISTINCT struct_pack(fecha, reporte, documento)) AS variants, variants > 1 AS conflicting
FROM equipment_ledger GROUP BY site, id_unico HAVING count(*) > 1
