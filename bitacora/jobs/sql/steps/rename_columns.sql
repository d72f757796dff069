SELECT * RENAME (numero_ap AS documento, unidad_que_entrega AS reporte, sn_equipo AS serie) FROM ap_raw
