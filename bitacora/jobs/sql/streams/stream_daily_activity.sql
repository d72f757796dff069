SELECT site, fecha::DATE AS event_day, tipo, count(*) AS events,
       count(*) FILTER (loaded_at::DATE - fecha::DATE > 7) AS late_events, max(loaded_at) AS last_loaded_at
FROM listed_events WHERE source <> 'ot2025_raw' GROUP BY ALL
