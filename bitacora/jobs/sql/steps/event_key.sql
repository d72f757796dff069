SELECT row_id, id_unico FROM hdv_im_raw LEFT JOIN high_index_history USING (row_id)
