SELECT site, row_no, under(cells, header, 'N°') AS numero, under(cells, header, 'N° AP ') AS numero_ap,
       under(cells, header, 'FECHA') AS fecha,
       under(cells, header, 'AÑO') AS anio, under(cells, header, 'EQUIPO') AS equipo,
       under(cells, header, 'MARCA') AS marca, under(cells, header, 'MODELO') AS modelo,
       under(cells, header, 'UNIDAD QUE ENTREGA') AS unidad_que_entrega,
       under(cells, header, 'SN EQUIPO EN PRESTAMO') AS sn_equipo,
       under(cells, header, 'NIC') AS nic, under(cells, header, 'OBSERVACIONES') AS observaciones
FROM online_records WHERE sheet = 'AP'
