WITH jobs AS {{staged_jobs_in_cents}},
offences AS (
    SELECT 'null_job_id' AS violation, job_id, NULL::VARCHAR AS skill FROM jobs WHERE job_id IS NULL
    UNION ALL SELECT 'null_job_title', job_id, NULL FROM jobs WHERE job_title IS NULL
    UNION ALL SELECT 'repeated_job_id', job_id, NULL FROM jobs WHERE job_id IS NOT NULL
        QUALIFY count(*) OVER (PARTITION BY job_id) > 1
    UNION ALL SELECT 'salary_out_of_range', job_id, NULL FROM jobs WHERE out_of_range
    UNION ALL SELECT 'null_in_pair', job_id, skill FROM staged_job_skills WHERE job_id IS NULL OR skill IS NULL
    UNION ALL SELECT 'repeated_pair', job_id, skill FROM staged_job_skills WHERE job_id IS NOT NULL AND skill IS NOT NULL
        QUALIFY count(*) OVER (PARTITION BY job_id, skill) > 1
    UNION ALL SELECT 'unknown_job', job_id, skill FROM staged_job_skills ANTI JOIN jobs USING (job_id)
        WHERE job_id IS NOT NULL
    UNION ALL SELECT 'unknown_skill', job_id, skill FROM staged_job_skills ANTI JOIN stored_skills ON skill = skill_name
        WHERE skill IS NOT NULL
)
SELECT violation, job_id, skill, count(*) AS row_count FROM offences GROUP BY ALL
