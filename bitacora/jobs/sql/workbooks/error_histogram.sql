SELECT workbook, stripped(string_split(message, ':')[-1]) AS reason, count(*) AS errors,
       min(index_row) AS first_index_row
FROM error_report GROUP BY ALL
