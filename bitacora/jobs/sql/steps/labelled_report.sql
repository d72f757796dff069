SELECT row_id, concat('Problema: ', cell(obs_clinica), ' // Trabajo realizado: ', cell(obs_eemm)) AS reporte
FROM ot2025_raw
