WITH cleaned AS (
    SELECT row_id, site, parsed_date(r.fecha) AS fecha, cell(tipo) AS tipo, cell(actividad) AS reporte,
           cell(documento) AS documento, normalized(cell(serie)) AS serie
    FROM hdv_im_raw r
)
SELECT *, event_id(fecha, serie, documento, tipo) AS id_unico FROM cleaned WHERE fecha IS NOT NULL
