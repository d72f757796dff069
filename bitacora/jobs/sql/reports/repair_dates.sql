-- The days on which a work order for a device was closed.
SELECT DISTINCT site, serie, fecha::DATE AS repaired_on FROM work_order_events
