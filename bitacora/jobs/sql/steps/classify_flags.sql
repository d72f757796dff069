SELECT workbook, sheet_idx, row_no, mc, mp,
       CASE WHEN normalized(mc) = 'X' THEN 'MANTENIMIENTO_CORRECTIVO'
            WHEN normalized(mp) = 'X' THEN 'MANTENIMIENTO_PREVENTIVO' ELSE 'SIN_TIPO' END AS tipo
FROM visit_cells
