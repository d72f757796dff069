WITH RECURSIVE links AS (
    SELECT * FROM (
        SELECT DISTINCT site, normalized(cell(serie)) AS serie, standardized(cell(nic)) AS nic
        FROM (SELECT site, serie, nic FROM pmp2025_raw
              UNION SELECT site, serie, nic FROM pmp_im_raw
              UNION SELECT site, serie, nic FROM hdv_im_raw))
    WHERE valid_nic(nic) AND digit_count(serie) >= 3 AND digit_count(nic) >= 3
), steps AS (
    SELECT site, 'serie' AS kind, serie AS identifier, 'nic' AS next_kind, nic AS next_identifier FROM links
    UNION ALL SELECT site, 'nic', nic, 'serie', serie FROM links
), reached AS (
    SELECT site, 'serie' AS kind, serie AS identifier, serie AS origin FROM links
    UNION
    SELECT site, next_kind, next_identifier, origin FROM reached JOIN steps USING (site, kind, identifier)
)
SELECT *, count(*) FILTER (kind = 'serie') OVER (PARTITION BY site, group_serie) AS group_serials,
       count(*) FILTER (kind = 'nic') OVER (PARTITION BY site, group_serie) AS group_nics
FROM (SELECT site, kind, identifier, min(origin) AS group_serie FROM reached GROUP BY ALL)
