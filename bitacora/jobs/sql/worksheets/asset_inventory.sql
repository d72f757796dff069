SELECT row_id, site, normalized(cell(r.serie)) AS serie, cell(nombre_equipo) AS equipo,
       cell(numero_inventario) AS numero_inventario, cell(modelo) AS modelo, cell(marca) AS marca,
       years.anio_adquisicion, cell(gestion_ambiental) AS gestion_ambiental, parsed_date(r.fecha) AS fecha,
       cell(recinto_sector) AS recinto_sector, cell(recinto) AS recinto, cell(responsable) AS responsable,
       normalized(cell(r.serie)) AS id_unico
FROM catastro_raw r JOIN coerce_integers years USING (row_id)
