SELECT source_name, job_category, count(*) AS job_count,
       count(*) / sum(count(*)) OVER (PARTITION BY source_name) AS source_share
FROM stored_jobs GROUP BY 1, 2
