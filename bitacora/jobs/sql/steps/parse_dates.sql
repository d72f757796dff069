SELECT row_id, parsed_date(fecha_cierre) AS fecha FROM ot2025_raw
