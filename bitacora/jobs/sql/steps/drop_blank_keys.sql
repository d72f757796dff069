SELECT row_id, serie FROM asset_inventory WHERE serie <> ''
