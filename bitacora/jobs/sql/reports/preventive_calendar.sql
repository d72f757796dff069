WITH planned AS (
    SELECT site, serie, categoria, servicio, mantenimiento, proveedor,
           CASE frecuencia WHEN 'MENSUAL' THEN 1 WHEN 'TRIMESTRAL' THEN 3 WHEN 'CUATRIMESTRAL' THEN 4
                           WHEN 'SEMESTRAL' THEN 6 WHEN 'ANUAL' THEN 12 END AS interval_months,
           list_position(['ENERO', 'FEBRERO', 'MARZO', 'ABRIL', 'MAYO', 'JUNIO', 'JULIO', 'AGOSTO', 'SEPTIEMBRE',
                          'OCTUBRE', 'NOVIEMBRE', 'DICIEMBRE'], fp) AS planned_month,
           CASE WHEN interval_months IS NULL THEN 'unknown_frequency'
                WHEN planned_month IS NULL AND interval_months > 1 THEN 'unknown_month' ELSE 'scheduled' END AS status
    FROM plan_upsert WHERE estado IS DISTINCT FROM 'DE BAJA'
)
SELECT site, serie, count(month) OVER (PARTITION BY site, serie ORDER BY month) AS visit_no,
       make_date(2026, month, 1) AS visit_month, status, interval_months, categoria, servicio, mantenimiento, proveedor
FROM planned
LEFT JOIN range(1, 13) months(month) ON interval_months = 1 OR (month - planned_month) % interval_months = 0
