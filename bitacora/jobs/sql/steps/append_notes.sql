SELECT workbook, sheet_idx, row_no, actividad, obs, stripped(concat(actividad, ' ', obs)) AS reporte FROM visit_cells
