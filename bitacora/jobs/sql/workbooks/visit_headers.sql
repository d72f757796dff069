-- Each headed sheet with its normalized header and its document column.
WITH headed AS (
    SELECT d.*, list_transform(cells, lambda c: normalized(c)) AS header
    FROM detect_header_row d JOIN sheet_rows USING (workbook, sheet_idx) WHERE row_no = header_row
)
SELECT *, coalesce(list_position(list_transform(header, lambda c: regexp_matches(c, 'DOCUMENTO|LINK')), true),
                   if(lead_dropped, 3, 2)) AS document_col
FROM headed
