-- The raw candidate rows once the delivery has landed.
SELECT * FROM ats_candidates
UNION ALL
SELECT candidate_id, req_id, department, source, applied_date, furthest_stage, furthest_stage_date,
    final_status, rejection_reason, dw_load_date, dw_source_file
FROM ${bronze_ingest}
WHERE target_table = 'ats_candidates'
