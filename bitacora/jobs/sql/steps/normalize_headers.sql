SELECT row_id AS "ROW_ID", site AS "SITE", loaded_at AS "LOADED_AT", serie AS "SERIE", fecha AS "FECHA",
       criticidad AS "CRITICIDAD", documento AS "DOCUMENTO", reporte AS "REPORTE", estado AS "ESTADO",
       observaciones AS "OBSERVACIONES"
FROM amfe_raw
