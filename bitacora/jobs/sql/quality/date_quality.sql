SELECT source, site, count(*) AS total_rows, count(*) FILTER (date_missing) AS missing,
       count(*) FILTER (NOT date_missing AND reading IS NULL) AS unparsed, count(reading) AS parsed,
       count(*) FILTER (reading.first_field = '%m') AS month_first,
       count(*) FILTER (reading.first_field = '%d' AND day(reading.moment) <= 12
                        AND day(reading.moment) <> month(reading.moment)) AS ambiguous,
       count(*) FILTER (reading.moment::DATE > loaded_at::DATE) AS after_arrival
FROM dated_cells GROUP BY ALL
