SELECT marca, modelo, count(DISTINCT [site, serie]) AS devices,
       count(DISTINCT [site, serie]) FILTER (repaired_on IS NOT NULL) AS failed_devices,
       count(repaired_on) AS failures, avg(gap) AS mean_gap_days, median(gap)::DOUBLE AS median_gap_days
FROM model_failures GROUP BY ALL
