-- The cells that matter of every row with a value in its sheet's date column.
SELECT workbook, sheet_idx, row_no, cell(under(cells, header, 'FECHA')) AS fecha_text,
       cell(under(cells, header, 'MC')) AS mc,
       cell(under(cells, header, 'MP')) AS mp, cell(under(cells, header, 'ACTIVIDAD')) AS actividad,
       cell(under(cells, header, 'OBS')) AS obs,
       cell(cells[document_col]) AS documento
FROM visit_headers JOIN sheet_rows USING (workbook, sheet_idx)
WHERE row_no > header_row AND cell(cells[date_col]) IS NOT NULL
