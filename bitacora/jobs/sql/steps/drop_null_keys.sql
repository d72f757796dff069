SELECT row_id, sn_equipo, fecha FROM ap_raw WHERE cell(sn_equipo) IS NOT NULL AND cell(fecha) IS NOT NULL
