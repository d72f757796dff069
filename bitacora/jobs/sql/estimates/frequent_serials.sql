SELECT serie, count(*) AS events_estimate, (sum(count(*)) OVER ())::BIGINT AS total_events
FROM listed_events GROUP BY serie QUALIFY events_estimate * 500 >= total_events
