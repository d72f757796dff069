SELECT row_id, generate_subscripts(tokens, 1)::INT AS token_no, unnest(tokens) AS serie
FROM (SELECT row_id, serial_tokens(sn_equipo) AS tokens FROM ap_raw)
