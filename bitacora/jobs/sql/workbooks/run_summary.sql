SELECT v.workbook, (SELECT count(*) FROM workbook_history h WHERE h.workbook = v.workbook) AS history_rows,
       count(DISTINCT nic) FILTER (o.status = 'ok') AS accepted_ids,
       count(DISTINCT nic) FILTER (o.status <> 'ok') AS rejected_ids, count(message) AS errors
FROM workbook_validation v LEFT JOIN asset_outcomes o USING (workbook)
GROUP BY v.workbook
