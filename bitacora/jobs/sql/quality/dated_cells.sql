-- The serial and date cell of every raw row that has a date column, and how the date reads.
SELECT *, date_reading(date_text) AS reading, coalesce(stripped(cell(date_text)), '') = '' AS date_missing
FROM (
    SELECT 'ae_raw' AS source, row_id, site, loaded_at, serie AS serial_text, fecha AS date_text FROM ae_raw
    UNION ALL SELECT 'ap_raw', row_id, site, loaded_at, sn_equipo, fecha FROM ap_raw
    UNION ALL SELECT 'cs_raw', row_id, site, loaded_at, serie, fecha FROM cs_raw
    UNION ALL SELECT 'ot2025_raw', row_id, site, loaded_at, identificacion_equipo, fecha_cierre FROM ot2025_raw
    UNION ALL SELECT 'hdv_im_raw', row_id, site, loaded_at, serie, fecha FROM hdv_im_raw
    UNION ALL SELECT 'catastro_raw', row_id, site, loaded_at, serie, fecha FROM catastro_raw
    UNION ALL SELECT 'amfe_raw', row_id, site, loaded_at, serie, fecha FROM amfe_raw
)
