SELECT site, serie, count(DISTINCT id_unico) AS hits, max(fecha) AS last_hit,
       first(reporte ORDER BY fecha DESC, reporte) AS reporte
FROM equipment_ledger
WHERE serie <> '' AND list_has_all(word_set(reporte), ['bateria', 'carga'])
GROUP BY site, serie
