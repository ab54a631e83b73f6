-- The last valid staged row of each id, as it would be stored.
SELECT * EXCLUDE (load_seq, skills, out_of_range)
         REPLACE (salary_min::DECIMAL(12, 2) AS salary_min, salary_max::DECIMAL(12, 2) AS salary_max,
                  salary_avg::DECIMAL(12, 2) AS salary_avg)
FROM {{staged_jobs_in_cents}}
WHERE job_id IS NOT NULL AND job_title IS NOT NULL AND NOT out_of_range
QUALIFY load_seq = max(load_seq) OVER (PARTITION BY job_id)
