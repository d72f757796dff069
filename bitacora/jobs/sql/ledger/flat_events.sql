-- The events of all five event sheets.
SELECT * FROM listed_events
UNION ALL BY NAME
SELECT 'hdv_im_raw' AS source, loaded_at, h.* FROM high_index_history h JOIN hdv_im_raw USING (row_id)
