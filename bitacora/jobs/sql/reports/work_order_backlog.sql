WITH order_months AS (
    SELECT site, opened, closed,
           unnest(generate_series(DATE '2019-01-01', DATE '2025-12-01', INTERVAL 1 MONTH))::DATE AS month_start
    FROM work_order_upsert WHERE opened IS NOT NULL AND (closed IS NULL OR closed >= opened)
), aged AS (
    SELECT *, CASE WHEN opened <= last_day(month_start) AND (closed IS NULL OR closed > last_day(month_start))
                   THEN last_day(month_start) - opened END AS age
    FROM order_months
)
SELECT site, month_start, count(*) FILTER (date_trunc('month', opened) = month_start) AS opened_orders,
       count(*) FILTER (date_trunc('month', closed) = month_start) AS closed_orders, count(age) AS backlog,
       avg(age) AS mean_age_days
FROM aged GROUP BY ALL
