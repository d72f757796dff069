-- Each distinct site, serial and code against every known serial of its site. The rules rank 1 to 3.
WITH compared AS (
    SELECT e.site, e.serie, e.nic, k.serie AS candidate,
           string_split(e.serie, '') AS a, string_split(k.serie, '') AS b,
           e.nic = k.code AS same_code,
           abs(length(e.serie) - length(k.serie)) <= 1 AND levenshtein(e.serie, k.serie) <= 4 AS is_near
    FROM (SELECT DISTINCT site, serie, nic FROM equipment_ledger) e
    JOIN (
        SELECT site, serie, CASE WHEN valid_nic(standardized(nic)) THEN standardized(nic) END AS code
        FROM inventory_upsert LEFT JOIN plan_upsert USING (site, serie) WHERE digit_count(serie) >= 3
    ) k USING (site)
    WHERE same_code OR is_near
), ranked AS (
    SELECT site, serie, nic, candidate,
           CASE WHEN serie = candidate THEN 1
                WHEN same_code THEN 2
                WHEN a[:-2] = b[:-2] AND digit_count(a[-1] || b[-1]) = 2 THEN NULL
                WHEN is_near AND common_start(a, b) + common_start(list_reverse(a), list_reverse(b))
                                 >= greatest(len(a), len(b)) - 1 THEN 3 END AS rule
    FROM compared QUALIFY rule = min(rule) OVER (PARTITION BY site, serie, nic)
), found AS (
    SELECT site, serie, nic, rule, count(*) AS candidates, min(candidate) AS candidate FROM ranked GROUP BY ALL
)
SELECT e.source, e.site, e.fecha, e.nic, e.serie, e.id_unico,
       coalesce(['serial', 'nic', 'typo'][rule], 'none') AS basis, coalesce(f.candidates, 0) AS candidates,
       CASE WHEN f.candidates = 1 THEN candidate END AS device_serie
FROM equipment_ledger e
LEFT JOIN found f ON e.site = f.site AND e.serie IS NOT DISTINCT FROM f.serie AND e.nic IS NOT DISTINCT FROM f.nic
