-- Every inventory device with its model, and each of its failure days with the gap since the one before.
SELECT site, serie, as_label(marca) AS marca, as_label(modelo) AS modelo, repaired_on,
       repaired_on - lag(repaired_on) OVER (PARTITION BY site, serie ORDER BY repaired_on) AS gap
FROM inventory_upsert
LEFT JOIN (SELECT * FROM repair_dates WHERE year(repaired_on) BETWEEN 2019 AND 2025) USING (site, serie)
