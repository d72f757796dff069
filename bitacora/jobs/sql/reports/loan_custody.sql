SELECT site, serie, row_number() OVER device AS handover_no, from_unit, to_unit, fecha AS held_from,
       lead(fecha) OVER device AS held_until, coalesce(lag(to_unit) OVER device <> from_unit, false) AS chain_broken
FROM (SELECT site, serie, fecha, from_unit, to_unit, min(row_id) AS first_row FROM loan_routes GROUP BY ALL)
WINDOW device AS (PARTITION BY site, serie ORDER BY fecha, first_row)
