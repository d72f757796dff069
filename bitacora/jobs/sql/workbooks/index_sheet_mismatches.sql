SELECT workbook, nic_key, 'no_sheet' AS problem, NULL::BIGINT AS sheet_idx, count(*) AS index_rows,
       0::BIGINT AS lost_visits
FROM assets_without_sheet GROUP BY workbook, nic_key
UNION ALL
SELECT workbook, sheet_key, 'unlisted', sheet_idx, 0, count(*)
FROM sheet_catalog c JOIN extract_sheet_events USING (workbook, sheet_idx) JOIN workbook_validation USING (workbook)
WHERE chosen AND status = 'ok'
  AND NOT EXISTS (SELECT 1 FROM asset_index i WHERE nic_valid AND i.workbook = c.workbook AND nic_key = sheet_key)
GROUP BY workbook, sheet_key, sheet_idx
