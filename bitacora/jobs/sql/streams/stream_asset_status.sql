SELECT site, serie,
       CASE source WHEN 'ae_raw' THEN 'delivered' WHEN 'ap_raw' THEN 'on_loan' ELSE 'at_service' END AS status,
       fecha AS status_since, documento, count(*) OVER (PARTITION BY site, serie) AS movements
FROM listed_events WHERE source <> 'ot2025_raw'
QUALIFY row_number() OVER (PARTITION BY site, serie ORDER BY fecha DESC, source, row_id DESC) = 1
