SELECT * FROM equipment_ledger WHERE source IN ('hdv_im_raw', 'sheet_rows')
