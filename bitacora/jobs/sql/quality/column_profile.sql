-- The outer joins give an empty table one row of nulls, so that its columns are listed too.
WITH stored AS (
    SELECT 'pmp2025_raw' AS source, to_json(t) AS record FROM range(1) LEFT JOIN pmp2025_raw t ON true
    UNION ALL SELECT 'pmp_im_raw', to_json(t) FROM range(1) LEFT JOIN pmp_im_raw t ON true
    UNION ALL SELECT 'ae_raw', to_json(t) FROM range(1) LEFT JOIN ae_raw t ON true
    UNION ALL SELECT 'ap_raw', to_json(t) FROM range(1) LEFT JOIN ap_raw t ON true
    UNION ALL SELECT 'cs_raw', to_json(t) FROM range(1) LEFT JOIN cs_raw t ON true
    UNION ALL SELECT 'catastro_raw', to_json(t) FROM range(1) LEFT JOIN catastro_raw t ON true
    UNION ALL SELECT 'ot2025_raw', to_json(t) FROM range(1) LEFT JOIN ot2025_raw t ON true
    UNION ALL SELECT 'hdv_im_raw', to_json(t) FROM range(1) LEFT JOIN hdv_im_raw t ON true
    UNION ALL SELECT 'amfe_raw', to_json(t) FROM range(1) LEFT JOIN amfe_raw t ON true
), cells AS (
    SELECT source, column_name, json_extract_string(record, column_name) AS typed, cell(typed) AS content,
           json_extract_string(record, 'row_id') AS row_id
    FROM (SELECT *, unnest(json_keys(record)) AS column_name FROM stored)
    WHERE column_name NOT IN ('row_id', 'site', 'loaded_at')
)
SELECT source, column_name, count(row_id) AS total_rows, count(row_id) - count(typed) AS null_cells,
       count(typed) - count(content) AS na_cells, count(*) FILTER (stripped(content) <> content) AS padded_cells,
       count(DISTINCT content) AS distinct_typed, count(DISTINCT normalized(content)) AS distinct_normalized,
       max(length(content))::INT AS max_length
FROM cells GROUP BY ALL
