WITH boards AS (
    SELECT source_name, count(*) AS job_count, count(salary_avg) AS jobs_with_salary,
           jobs_with_salary / job_count AS salary_coverage
    FROM stored_jobs WHERE source_name IS NOT NULL GROUP BY 1
)
SELECT row_number() OVER (ORDER BY salary_coverage DESC, job_count DESC, source_name)::INTEGER AS usefulness_rank, *
FROM boards
