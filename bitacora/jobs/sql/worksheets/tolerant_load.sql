SELECT source, CASE WHEN rows_in = 0 THEN 'empty' ELSE 'ok' END AS status, rows_in
FROM (
    SELECT 'pmp2025_raw' AS source, count(*) AS rows_in FROM pmp2025_raw
    UNION ALL SELECT 'pmp_im_raw', count(*) FROM pmp_im_raw
    UNION ALL SELECT 'ae_raw', count(*) FROM ae_raw
    UNION ALL SELECT 'ap_raw', count(*) FROM ap_raw
    UNION ALL SELECT 'cs_raw', count(*) FROM cs_raw
    UNION ALL SELECT 'catastro_raw', count(*) FROM catastro_raw
    UNION ALL SELECT 'ot2025_raw', count(*) FROM ot2025_raw
    UNION ALL SELECT 'hdv_im_raw', count(*) FROM hdv_im_raw
    UNION ALL SELECT 'amfe_raw', count(*) FROM amfe_raw
)
