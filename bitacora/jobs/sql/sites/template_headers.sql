-- The nine worksheets with their required and their optional headers.
SELECT * FROM (VALUES
    ('PMP2025', 'pmp2025_raw', ['CATEGORÍA', 'SERIE'],
     ['NIC', 'SERVICIO', 'FRECUENCIA', 'MANTENIMIENTO INTERNO O MANTENIMIENTO EXTERNO O CONTRATO', 'PROVEEDOR',
      'FP', 'SITUACIÓN (LPF)']),
    ('PMP IM>12', 'pmp_im_raw', ['SERIE'],
     ['NIC', 'SERVICIO', 'FRECUENCIA', 'MANTENIMIENTO INTERNO O MANTENIMIENTO EXTERNO O CONTRATO', 'PROVEEDOR',
      'FP', 'ESTADO']),
    ('AE', 'ae_raw', ['N°', 'FECHA', 'SERIE'], ['OBSERVACIÓN']),
    ('AP', 'ap_raw', ['N° AP ', 'FECHA', 'SN EQUIPO EN PRESTAMO'],
     ['N°', 'AÑO', 'EQUIPO', 'MARCA', 'MODELO', 'UNIDAD QUE ENTREGA', 'NIC', 'OBSERVACIONES']),
    ('CS', 'cs_raw', [' N°', 'FECHA', 'SERIE'], ['OBSERVACION']),
    ('CATASTRO', 'catastro_raw', ['SERIE'],
     ['NOMBRE EQUIPO', 'N° INVENTARIO', 'MODELO', 'MARCA', 'AÑO DE ADQUISICIÓN', 'GESTIÓN AMBIENTAL', 'FECHA',
      'RECINTO (SECTOR)', 'RECINTO', 'RESPONSABLE CATASTRO']),
    ('OT2025', 'ot2025_raw', ['OT', 'IDENTIFICACIÓN DEL EQUIPO', 'OBS CLÍNICA', 'OBS EEMM', 'FECHA CIERRE'],
     ['FECHA INGRESO', 'SERVICIO']),
    ('HDV IM≥12', 'hdv_im_raw', ['SERIE', 'FECHA'], ['NIC', 'TIPO', 'ACTIVIDAD', 'DOCUMENTO']),
    ('AMFE EQUIPOS', 'amfe_raw', [],
     ['Serie', 'Fecha', 'Criticidad', 'Documento', 'Reporte', 'Estado', 'Observaciones'])
) AS listed(sheet, raw_table, required_headers, optional_headers)
