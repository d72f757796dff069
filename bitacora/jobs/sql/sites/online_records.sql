-- Every exported record beside its sheet's header.
SELECT site, sheet, r.row_no, r.cells, h.cells AS header
FROM online_rows r JOIN online_rows h USING (site, sheet)
WHERE h.row_no = 1 AND r.row_no > 1
