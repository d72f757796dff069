SELECT row_id, cell(r.nic) AS nic, standardized(cell(r.nic)) AS nic_key FROM pmp2025_raw r
