WITH exported_jobs AS {{scan_typed_exports}},
exported_pairs AS {{bridge_with_ids}}
FROM (WITH stored_jobs AS (FROM exported_jobs), stored_job_skills AS (FROM exported_pairs) FROM {{headline_measures}})
