WITH RECURSIVE listed AS (
    SELECT DISTINCT source, row_id, site, fecha::DATE AS listed_on, serie
    FROM listed_events WHERE source IN ('ae_raw', 'ap_raw') AND digit_count(serie) >= 3
), pairs AS (
    SELECT a.site, a.serie, b.serie AS partner
    FROM listed a JOIN listed b USING (source, row_id) WHERE a.serie <> b.serie
    GROUP BY ALL HAVING count(DISTINCT a.listed_on) >= 2
), reached AS (
    SELECT site, serie, serie AS origin FROM pairs
    UNION
    SELECT site, partner, origin FROM reached JOIN pairs USING (site, serie) WHERE origin < partner
)
SELECT *, count(*) OVER (PARTITION BY site, kit_serie) AS kit_size
FROM (SELECT site, serie, count(*) AS partners FROM pairs GROUP BY ALL)
JOIN (SELECT site, serie, min(origin) AS kit_serie FROM reached GROUP BY ALL) USING (site, serie)
