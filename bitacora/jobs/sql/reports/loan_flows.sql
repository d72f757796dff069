WITH flows AS (
    SELECT site, from_unit, to_unit, count(DISTINCT row_id) AS loans, count(DISTINCT serie) AS devices,
           max(fecha) AS last_loan
    FROM loan_routes GROUP BY ALL
)
SELECT f.*, f.loans - coalesce(back.loans, 0) AS net_loans
FROM flows f
LEFT JOIN flows back ON back.site = f.site AND back.from_unit = f.to_unit AND back.to_unit = f.from_unit
