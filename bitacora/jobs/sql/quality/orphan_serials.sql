SELECT site, serie, count(*) AS events, count(DISTINCT source) AS sources, min(fecha) AS first_seen,
       max(fecha) AS last_seen,
       (SELECT count(DISTINCT i.site) FROM asset_inventory i WHERE i.serie = e.serie) AS other_sites
FROM flat_events e ANTI JOIN asset_inventory USING (site, serie)
WHERE serie <> ''
GROUP BY site, serie
