SELECT row_id, serie, nic, servicio, frecuencia, mantenimiento, proveedor, fp, estado FROM pmp_im_raw
