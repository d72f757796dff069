-- The days on which either history records preventive work on a device.
SELECT DISTINCT site, serie, fecha::DATE AS visited_on
FROM union_histories WHERE normalized(tipo) = 'MANTENIMIENTO_PREVENTIVO'
