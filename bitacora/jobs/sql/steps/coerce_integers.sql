WITH numbers AS (
    SELECT row_id, cell(anio_adquisicion) AS typed,
           CASE WHEN regexp_full_match(stripped(typed), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                THEN try_cast(stripped(typed) AS DECIMAL(38, 18)) END AS number
    FROM catastro_raw
)
SELECT row_id, CASE WHEN number = trunc(number) THEN try_cast(number AS BIGINT) END AS anio_adquisicion, typed
FROM numbers
