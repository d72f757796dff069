SELECT i.*, p.* EXCLUDE (site, serie, row_id) FROM inventory_upsert i JOIN plan_upsert p USING (site, serie)
