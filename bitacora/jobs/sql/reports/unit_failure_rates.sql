WITH held AS (
    SELECT site, serie, recinto_sector,
           unnest(range(greatest(valid_from::DATE, DATE '2019-01-01'), least(valid_to::DATE, DATE '2026-01-01'),
                        INTERVAL 1 DAY))::DATE AS held_on
    FROM inventory_versions
)
SELECT h.site, recinto_sector, count(DISTINCT h.serie) AS devices, count(*) AS device_days,
       count(repaired_on) AS failures, 365 * count(repaired_on) / count(*) AS failures_per_year
FROM held h LEFT JOIN repair_dates r ON r.site = h.site AND r.serie = h.serie AND repaired_on = held_on
GROUP BY ALL
