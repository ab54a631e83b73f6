WITH stored_keys AS (
    SELECT array_to_string(list_transform(
               [job_title, coalesce(company_name, ''), coalesce(location, '')],
               lambda piece: trim(regexp_replace(lower(piece), '[^a-z0-9\x{1780}-\x{17FF}]+', ' ', 'g'))), '|') AS duplicate_key,
           min(job_id) AS same_posting
    FROM stored_jobs GROUP BY 1
)
SELECT job_id, job_title, company_name, location,
       CASE WHEN same_id IS NOT NULL THEN 'known_id'
            WHEN same_posting IS NOT NULL THEN 'known_posting'
            WHEN salary_max >= 1e10 THEN 'refused'
            ELSE 'new' END AS status,
       coalesce(same_id, same_posting) AS stored_job_id
FROM {{clean_postings}}
JOIN (SELECT job_id, duplicate_key FROM {{dedup_postings}} WHERE outcome = 'kept') USING (job_id)
LEFT JOIN (SELECT job_id, job_id AS same_id FROM stored_jobs) USING (job_id)
LEFT JOIN stored_keys USING (duplicate_key)
