WITH listed AS (
    SELECT site, sheet, cells, list_transform(cells, lambda c: normalized(c)) AS loose, required_headers,
           unnest(required_headers || optional_headers) AS header
    FROM online_rows JOIN template_headers USING (sheet) WHERE row_no = 1
)
SELECT site, sheet, header, list_contains(required_headers, header) AS required,
       CASE WHEN list_contains(cells, header) THEN 'exact'
            WHEN list_contains(loose, normalized(header)) THEN 'respelled' ELSE 'absent' END AS status,
       coalesce(list_position(cells, header), list_position(loose, normalized(header))) AS col_no,
       coalesce(len(list_filter(loose, lambda c: c = normalized(header))), 0)::INT AS copies,
       required AND status <> 'exact' AS blocking
FROM listed
