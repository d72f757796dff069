WITH cleaned AS (
    SELECT site, normalized(cell(ot)) AS ot, row_id, loaded_at, parsed_date(fecha_ingreso)::DATE AS opened,
           parsed_date(fecha_cierre)::DATE AS closed, normalized(cell(servicio)) AS servicio,
           cell(identificacion_equipo) AS identificacion_equipo, cell(obs_clinica) AS problema,
           cell(obs_eemm) AS trabajo
    FROM ot2025_raw
)
SELECT site, ot, row_id, opened, closed, CASE WHEN closed >= opened THEN (closed - opened)::INT END AS repair_days,
       servicio, identificacion_equipo, problema, trabajo
FROM cleaned WHERE ot <> ''
QUALIFY row_number() OVER (PARTITION BY site, ot ORDER BY loaded_at DESC, row_id DESC) = 1
