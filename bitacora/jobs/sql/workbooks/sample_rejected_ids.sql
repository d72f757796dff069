SELECT workbook, (row_number() OVER (PARTITION BY workbook ORDER BY nic))::INT AS sample_no, nic
FROM (SELECT DISTINCT workbook, nic FROM asset_outcomes WHERE status <> 'ok')
QUALIFY sample_no <= 10
