WITH surveyed AS (
    SELECT site, serie, fecha, [as_label(recinto_sector), as_label(recinto)] AS place
    FROM asset_inventory WHERE serie <> '' AND fecha IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY site, serie, fecha ORDER BY row_id DESC) = 1
), moves AS (
    SELECT *, place IS DISTINCT FROM lag(place) OVER (PARTITION BY site, serie ORDER BY fecha) AS moved FROM surveyed
), numbered AS (
    SELECT *, count(*) FILTER (moved) OVER (PARTITION BY site, serie ORDER BY fecha) AS version_no FROM moves
)
SELECT site, serie, version_no, place[1] AS recinto_sector, place[2] AS recinto, min(fecha) AS valid_from,
       lead(min(fecha)) OVER (PARTITION BY site, serie ORDER BY version_no) AS valid_to, count(*) AS surveys
FROM numbered GROUP BY site, serie, version_no, place
