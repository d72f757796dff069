WITH named AS (
    SELECT workbook, sheet_key AS nic_key, count(*) AS sheets, max(sheet_idx) FILTER (chosen) AS sheet_idx,
           arg_max(read_error, c.sheet_idx) AS last_error
    FROM sheet_catalog c GROUP BY ALL
), judged AS (
    SELECT *, CASE WHEN NOT nic_valid THEN 'invalid_id' WHEN sheets IS NULL THEN 'no_sheet'
                   WHEN sheet_idx IS NULL THEN 'error' WHEN header_row IS NULL THEN 'bad_structure'
                   ELSE 'ok' END AS status
    FROM asset_index LEFT JOIN named USING (workbook, nic_key) LEFT JOIN detect_header_row USING (workbook, sheet_idx)
)
SELECT workbook, index_row, nic, status, CASE WHEN nic_valid THEN sheet_idx END AS sheet_idx,
       'NIC ' || nic || ': ' || CASE status WHEN 'no_sheet' THEN 'Hoja no encontrada'
                                            WHEN 'bad_structure' THEN 'Estructura de datos no válida o vacía'
                                            WHEN 'error' THEN 'Error inesperado - ' || last_error END AS message
FROM judged
