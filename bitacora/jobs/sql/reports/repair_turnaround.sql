WITH sent AS (
    SELECT DISTINCT site, serie, fecha::DATE AS sent_on FROM service_dispatch_events
), answered AS (
    SELECT *, (SELECT min(fecha::DATE) FROM delivery_events d
               WHERE d.site = s.site AND d.serie = s.serie AND fecha::DATE >= sent_on) AS returned_on
    FROM sent s
)
SELECT *, (returned_on - sent_on)::INT AS days_away,
       EXISTS (SELECT 1 FROM sent s WHERE s.site = a.site AND s.serie = a.serie AND s.sent_on > a.sent_on
                                      AND (returned_on IS NULL OR s.sent_on < returned_on)) AS sent_again
FROM answered a
