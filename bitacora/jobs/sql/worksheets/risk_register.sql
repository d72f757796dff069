WITH cleaned AS (
    SELECT row_id, site, cell(criticidad) AS criticidad, cell(documento) AS documento, cell(reporte) AS reporte,
           parsed_date(r.fecha) AS fecha, normalized(cell(serie)) AS serie, cell(estado) AS estado,
           cell(observaciones) AS observaciones
    FROM amfe_raw r
)
SELECT *, concat(serie, '_', strftime(fecha, '%Y-%m-%d')) AS id_unico FROM cleaned WHERE fecha IS NOT NULL
