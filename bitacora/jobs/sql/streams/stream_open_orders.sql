SELECT site, coalesce(servicio, '') AS servicio, count(*) FILTER (closed IS NULL) AS open_orders,
       count(closed) AS closed_orders, min(opened) FILTER (closed IS NULL) AS oldest_open
FROM work_order_upsert GROUP BY ALL
