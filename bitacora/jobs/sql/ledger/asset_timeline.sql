SELECT site, serie, row_number() OVER device AS event_no, fecha, tipo, id_unico, copies,
       lag(tipo) OVER device AS previous_tipo,
       (fecha::DATE - lag(fecha::DATE) OVER device)::INT AS days_since_previous
FROM (
    SELECT site, serie, fecha, coalesce(tipo, '') AS tipo, id_unico, count(*) AS copies
    FROM equipment_ledger WHERE serie <> '' GROUP BY ALL
)
WINDOW device AS (PARTITION BY site, serie ORDER BY fecha, id_unico, tipo)
