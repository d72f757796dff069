WITH entries AS (
    SELECT row_id, site, serie, fecha::DATE AS assessed_on, normalized(criticidad) AS criticidad,
           normalized(estado) AS estado
    FROM risk_register WHERE serie <> ''
)
SELECT entries.*, count(*) FILTER (assessed_on - repaired_on BETWEEN 1 AND 180) AS repairs_before,
       count(*) FILTER (repaired_on - assessed_on BETWEEN 1 AND 180) AS repairs_after,
       min(repaired_on) FILTER (repaired_on > assessed_on) AS next_repair
FROM entries LEFT JOIN repair_dates USING (site, serie)
GROUP BY ALL
