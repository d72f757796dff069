SELECT row_id, normalized(cell(serie)) AS serie, normalized(cell(r.nic)) AS nic,
       standardized(cell(r.nic)) AS nic_key, valid_nic(nic_key) AS nic_valid
FROM hdv_im_raw r
