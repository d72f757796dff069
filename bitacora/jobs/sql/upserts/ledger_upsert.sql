SELECT site, id_unico, source, row_id, fecha, tipo, reporte, documento, serie,
       min(loaded_at) OVER (PARTITION BY site, id_unico) AS first_loaded_at, loaded_at AS last_loaded_at
FROM flat_events
QUALIFY row_number() OVER (PARTITION BY site, id_unico ORDER BY loaded_at DESC, row_id DESC, source DESC) = 1
