WITH complete AS (
    SELECT site, raw_table AS source, row_no, cells, header
    FROM online_records JOIN template_headers USING (sheet) WHERE list_has_all(header, required_headers)
), typed AS (
    SELECT site, source, row_no, under(cells, header, 'FECHA') AS fecha, 'ENTREGA' AS tipo,
           cell(under(cells, header, 'OBSERVACIÓN')) AS reporte,
           cell(under(cells, header, 'N°')) AS documento, serial_tokens(under(cells, header, 'SERIE')) AS serials
    FROM complete WHERE source = 'ae_raw'
    UNION ALL
    SELECT site, source, row_no, under(cells, header, 'FECHA'), 'PRESTAMO',
           cell(under(cells, header, 'UNIDAD QUE ENTREGA')),
           cell(under(cells, header, 'N° AP ')), serial_tokens(under(cells, header, 'SN EQUIPO EN PRESTAMO'))
    FROM complete WHERE source = 'ap_raw'
    UNION ALL
    SELECT site, source, row_no, under(cells, header, 'FECHA'), 'SALIDA A SERVICIO TECNICO',
           cell(under(cells, header, 'OBSERVACION')),
           cell(under(cells, header, ' N°')), serial_tokens(under(cells, header, 'SERIE'))
    FROM complete WHERE source = 'cs_raw'
    UNION ALL
    SELECT site, source, row_no, under(cells, header, 'FECHA CIERRE'), 'ORDEN DE TRABAJO',
           concat('Problema: ', cell(under(cells, header, 'OBS CLÍNICA')),
                  ' // Trabajo realizado: ', cell(under(cells, header, 'OBS EEMM'))),
           cell(under(cells, header, 'OT')), serial_tokens(under(cells, header, 'IDENTIFICACIÓN DEL EQUIPO'))
    FROM complete WHERE source = 'ot2025_raw'
    UNION ALL
    SELECT site, source, row_no, under(cells, header, 'FECHA'),
           if(list_contains(header, 'TIPO'), cell(under(cells, header, 'TIPO')), ''),
           if(list_contains(header, 'ACTIVIDAD'), cell(under(cells, header, 'ACTIVIDAD')), ''),
           if(list_contains(header, 'DOCUMENTO'), cell(under(cells, header, 'DOCUMENTO')), ''),
           [normalized(cell(under(cells, header, 'SERIE')))]
    FROM complete WHERE source = 'hdv_im_raw'
), exploded AS (
    SELECT site, source, row_no, parsed_date(t.fecha) AS fecha, tipo, reporte, documento, unnest(serials) AS serie
    FROM typed t
)
SELECT *, event_id(fecha, serie, documento, tipo) AS id_unico FROM exploded WHERE fecha IS NOT NULL
