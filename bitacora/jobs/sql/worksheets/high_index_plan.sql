SELECT row_id, site, normalized(cell(r.serie)) AS serie, normalized(cell(nic)) AS nic,
       'Equipo con índice de mantenimiento mayor a 12' AS categoria,
       normalized(cell(servicio)) AS servicio, normalized(cell(frecuencia)) AS frecuencia,
       normalized(cell(mantenimiento)) AS mantenimiento, normalized(cell(proveedor)) AS proveedor,
       normalized(cell(fp)) AS fp, normalized(cell(estado)) AS estado,
       normalized(cell(r.serie)) AS id_unico
FROM pmp_im_raw r
