SELECT site, sheet, NOT bool_or(blocking) AS accepted,
       coalesce(string_agg(header, ',' ORDER BY header) FILTER (blocking), '') AS missing_columns
FROM header_check GROUP BY ALL
