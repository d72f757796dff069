SELECT row_id, r.categoria AS code, p.categoria FROM pmp2025_raw r JOIN maintenance_plan p USING (row_id)
