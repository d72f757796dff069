SELECT row_id, cell(r.nic) AS nic, standardized(cell(r.nic)) AS nic_key, valid_nic(nic_key) AS nic_valid
FROM ap_raw r
