-- The loan events that name a route.
SELECT *, stripped(left(route, strpos(route, ' A ') - 1)) AS from_unit,
       stripped(substr(route, strpos(route, ' A ') + 3)) AS to_unit
FROM (SELECT *, normalized(reporte) AS route FROM loan_events)
WHERE contains(route, ' A ')
