WITH months AS (
    SELECT marca, modelo, date_trunc('month', repaired_on)::DATE AS month_start, count(*) AS failures,
           count(DISTINCT site) AS sites
    FROM model_failures WHERE repaired_on >= DATE '2020-01-01' GROUP BY ALL
), compared AS (
    SELECT *, (SELECT count(*) FROM model_failures f
               WHERE f.marca = m.marca AND f.modelo = m.modelo
                 AND repaired_on >= month_start - INTERVAL 12 MONTH AND repaired_on < month_start) AS year_before
    FROM months m
)
SELECT * EXCLUDE (year_before), year_before / 12 AS baseline, failures >= 5 AND 4 * failures > year_before AS spike
FROM compared
