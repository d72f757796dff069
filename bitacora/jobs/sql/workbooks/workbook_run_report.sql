SELECT workbook, 'status' AS section, 1 AS item_no, status AS label, NULL::BIGINT AS amount FROM workbook_validation
UNION ALL
SELECT workbook, 'summary', unnest([1, 2, 3, 4]), unnest(['history_rows', 'accepted_ids', 'rejected_ids', 'errors']),
       unnest([history_rows, accepted_ids, rejected_ids, errors])
FROM run_summary
UNION ALL
SELECT workbook, 'rejected_id', sample_no, nic, NULL FROM sample_rejected_ids
UNION ALL
SELECT workbook, 'common_error', error_rank, reason, errors FROM top_errors
