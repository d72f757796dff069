-- The events of the four sheets whose serial cells are lists.
WITH typed AS (
    SELECT 'ae_raw' AS source, row_id, site, loaded_at, fecha, 'ENTREGA' AS tipo,
           cell(observacion) AS reporte, numero AS documento, serie
    FROM ae_raw
    UNION ALL
    SELECT 'ap_raw', row_id, site, loaded_at, fecha, 'PRESTAMO', cell(unidad_que_entrega), numero_ap, sn_equipo
    FROM ap_raw
    UNION ALL
    SELECT 'cs_raw', row_id, site, loaded_at, fecha, 'SALIDA A SERVICIO TECNICO', cell(observacion), numero, serie
    FROM cs_raw
    UNION ALL
    SELECT 'ot2025_raw', row_id, site, loaded_at, fecha_cierre, 'ORDEN DE TRABAJO',
           concat('Problema: ', cell(obs_clinica), ' // Trabajo realizado: ', cell(obs_eemm)),
           ot, identificacion_equipo
    FROM ot2025_raw
), exploded AS (
    SELECT source, row_id, site, loaded_at, parsed_date(t.fecha) AS fecha, tipo, reporte,
           cell(documento) AS documento, unnest(serial_tokens(t.serie)) AS serie
    FROM typed t
)
SELECT *, event_id(fecha, serie, documento, tipo) AS id_unico FROM exploded WHERE fecha IS NOT NULL
