WITH widths AS (
    SELECT site, sheet, max(len(cells)) AS width FROM online_rows GROUP BY ALL
), numbered AS (
    SELECT *, unnest(generate_series(1, width))::INT AS col_no FROM online_records JOIN widths USING (site, sheet)
)
SELECT site, sheet, row_no, col_no, coalesce(header[col_no], '') AS header, coalesce(cells[col_no], '') AS cell_text
FROM numbered
