SELECT workbook, sheet_idx, document_col FROM visit_headers
