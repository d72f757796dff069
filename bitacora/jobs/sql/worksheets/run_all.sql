SELECT * FROM tolerant_load JOIN (
    SELECT 'pmp2025_raw' AS source, count(*) AS rows_out FROM maintenance_plan
    UNION ALL SELECT 'pmp_im_raw', count(*) FROM high_index_plan
    UNION ALL SELECT 'ae_raw', count(*) FROM delivery_events
    UNION ALL SELECT 'ap_raw', count(*) FROM loan_events
    UNION ALL SELECT 'cs_raw', count(*) FROM service_dispatch_events
    UNION ALL SELECT 'catastro_raw', count(*) FROM asset_inventory
    UNION ALL SELECT 'ot2025_raw', count(*) FROM work_order_events
    UNION ALL SELECT 'hdv_im_raw', count(*) FROM high_index_history
    UNION ALL SELECT 'amfe_raw', count(*) FROM risk_register
) USING (source)
