SELECT row_id, cell(numero) AS numero, unnest(serial_tokens(r.serie)) AS serie FROM ae_raw r
