WITH listed AS (
    SELECT workbook, row_no AS index_row, cell(under(cells, header, 'EQUIPO')) AS equipo,
           cell(under(cells, header, 'NIC')) AS nic,
           normalized(cell(under(cells, header, 'SERIE'))) AS serie
    FROM index_headers JOIN sheet_rows USING (workbook, sheet_idx) JOIN workbook_validation USING (workbook)
    WHERE status = 'ok' AND row_no > 6
)
SELECT *, standardized(nic) AS nic_key, valid_nic(nic_key) AS nic_valid FROM listed WHERE nic IS NOT NULL
