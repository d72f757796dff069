SELECT CASE grouping(site, event_year, event_month)
            WHEN 0 THEN 'month' WHEN 1 THEN 'year' WHEN 3 THEN 'site' ELSE 'all' END AS grain,
       site, event_year, event_month,
       count(*) FILTER (kind = 'ENTREGA') AS deliveries,
       count(*) FILTER (kind = 'PRESTAMO') AS loans,
       count(*) FILTER (kind = 'SALIDA A SERVICIO TECNICO') AS dispatches,
       count(*) FILTER (kind = 'ORDEN DE TRABAJO') AS work_orders,
       count(*) FILTER (kind = 'MANTENIMIENTO_PREVENTIVO') AS preventive,
       count(*) FILTER (kind = 'MANTENIMIENTO_CORRECTIVO') AS corrective,
       count(*) - deliveries - loans - dispatches - work_orders - preventive - corrective AS other_events,
       count(DISTINCT device) AS devices
FROM (
    SELECT site, year(fecha)::INT AS event_year, month(fecha)::INT AS event_month, normalized(tipo) AS kind,
           CASE WHEN serie <> '' THEN [site, serie] END AS device
    FROM equipment_ledger
)
GROUP BY ROLLUP (site, event_year, event_month)
HAVING count(*) > 0
