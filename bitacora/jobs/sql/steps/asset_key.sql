SELECT row_id, id_unico FROM amfe_raw LEFT JOIN risk_register USING (row_id)
