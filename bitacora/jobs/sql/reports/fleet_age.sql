SELECT site, equipo, count(*) AS devices, count(age) AS known_age, count(*) FILTER (age > 10) AS past_life,
       avg(age) AS mean_age, median(age)::DOUBLE AS median_age
FROM (
    SELECT site, as_label(equipo) AS equipo,
           CASE WHEN anio_adquisicion BETWEEN 1950 AND 2025 THEN 2025 - anio_adquisicion END AS age
    FROM inventory_upsert
)
GROUP BY ALL
