SELECT DISTINCT s.row_id AS dispatch_row_id, d.row_id AS delivery_row_id, serie, site, s.fecha::DATE AS sent_on,
       d.fecha::DATE AS returned_on, (returned_on - sent_on)::INT AS days_away
FROM service_dispatch_events s JOIN delivery_events d USING (site, serie)
WHERE days_away BETWEEN 0 AND 90
