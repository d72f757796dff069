-- One edit apart: outside their common start and common end, neither text has more than one character.
WITH pairs AS (
    SELECT site, serie, suggestion, events, string_split(serie, '') AS a, string_split(suggestion, '') AS b
    FROM orphan_serials
    JOIN (SELECT DISTINCT site, serie AS suggestion FROM asset_inventory WHERE serie <> '') USING (site)
    WHERE abs(length(serie) - length(suggestion)) <= 1 AND levenshtein(serie, suggestion) <= 4
)
SELECT site, serie, suggestion, count(*) OVER (PARTITION BY site, serie) AS candidates, events
FROM pairs
WHERE common_start(a, b) + common_start(list_reverse(a), list_reverse(b)) >= greatest(len(a), len(b)) - 1
