SELECT DISTINCT site, serie, id_unico, fecha::DATE AS sent_on, as_label(documento) AS documento, servicio, proveedor
FROM service_dispatch_events JOIN plan_upsert USING (site, serie)
WHERE categoria = 'Equipo crítico'
