SELECT year(fecha)::INT AS event_year, source, nullif(site, '') AS site, row_id, fecha, nullif(tipo, '') AS tipo,
       nullif(reporte, '') AS reporte, nullif(documento, '') AS documento, nullif(serie, '') AS serie, id_unico
FROM flat_events
