WITH gaps AS (
    SELECT *, repaired_on - lag(repaired_on) OVER (PARTITION BY site, serie ORDER BY repaired_on) AS gap
    FROM repair_dates
), numbered AS (
    SELECT *, count(*) FILTER (gap IS NULL OR gap > 30)
              OVER (PARTITION BY site, serie ORDER BY repaired_on) AS episode_no
    FROM gaps
)
SELECT site, serie, episode_no, min(repaired_on) AS first_day, max(repaired_on) AS last_day,
       count(DISTINCT id_unico) AS repairs, max(repaired_on) > min(repaired_on) AS recurrent
FROM numbered JOIN (SELECT *, fecha::DATE AS repaired_on FROM work_order_events) USING (site, serie, repaired_on)
GROUP BY ALL
