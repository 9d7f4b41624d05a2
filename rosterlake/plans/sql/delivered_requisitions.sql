-- The raw requisition rows once the delivery has landed.
SELECT * FROM ats_requisitions
UNION ALL
SELECT req_id, department, level, location, opened_date, closed_date, hiring_manager_id, status,
    dw_load_date, dw_source_file
FROM ${bronze_ingest}
WHERE target_table = 'ats_requisitions'
