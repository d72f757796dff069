SELECT *, '' AS tipo FROM amfe_raw
