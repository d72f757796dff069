WITH expected AS (
    SELECT site, unnest((SELECT list(struct_pack(sheet, raw_table)) FROM template_headers), recursive := true)
    FROM (SELECT DISTINCT site FROM online_rows)
), found AS (
    SELECT site, sheet, count(*) FILTER (row_no > 1) AS body, max(len(cells)) FILTER (row_no = 1) AS width
    FROM online_rows GROUP BY ALL
)
SELECT site, sheet, raw_table,
       CASE WHEN body IS NULL THEN 'missing' WHEN body > 0 AND width > 0 THEN 'landed' ELSE 'empty' END AS status,
       if(status = 'landed', body, 0) AS records, if(status = 'landed', width, 0)::INT AS header_cells
FROM expected LEFT JOIN found USING (site, sheet)
