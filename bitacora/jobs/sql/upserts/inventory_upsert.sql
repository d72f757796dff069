SELECT site, serie, * EXCLUDE (site, serie, id_unico)
FROM asset_inventory WHERE serie <> ''
QUALIFY row_number() OVER (PARTITION BY site, serie ORDER BY fecha DESC NULLS LAST, row_id DESC) = 1
