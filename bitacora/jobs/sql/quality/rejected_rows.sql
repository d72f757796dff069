WITH kept AS (
    SELECT source, row_id FROM flat_events UNION SELECT 'amfe_raw', row_id FROM risk_register
)
SELECT source, row_id, site,
       CASE WHEN source NOT IN ('hdv_im_raw', 'amfe_raw') AND cell(serial_text) IS NULL THEN 'no_serial'
            WHEN source NOT IN ('hdv_im_raw', 'amfe_raw') AND len(serial_tokens(serial_text)) = 0 THEN 'no_token'
            WHEN date_missing THEN 'no_date' ELSE 'bad_date' END AS reason,
       serial_text, date_text
FROM dated_cells ANTI JOIN kept USING (source, row_id)
WHERE source <> 'catastro_raw'
