SELECT *, 'ENTREGA' AS tipo FROM ae_raw
