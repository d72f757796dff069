SELECT i.* EXCLUDE (nic_valid)
FROM asset_index i JOIN asset_outcomes USING (workbook, index_row) WHERE status IN ('no_sheet', 'error')
