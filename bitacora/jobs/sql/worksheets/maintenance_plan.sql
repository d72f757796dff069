SELECT row_id, site, normalized(cell(r.serie)) AS serie, normalized(cell(nic)) AS nic,
       CASE categoria WHEN 'EC' THEN 'Equipo crítico' WHEN 'ER' THEN 'Equipo relevante'
                      ELSE 'NO_DEFINIDO' END AS categoria,
       normalized(cell(servicio)) AS servicio, normalized(cell(frecuencia)) AS frecuencia,
       normalized(cell(mantenimiento)) AS mantenimiento, normalized(cell(proveedor)) AS proveedor,
       normalized(cell(fp)) AS fp, normalized(cell(situacion_lpf)) AS estado,
       normalized(cell(r.serie)) AS id_unico
FROM pmp2025_raw r
