WITH texts AS (
    SELECT job_id AS id, concat(job_title, ' ', job_category, ' ', job_description, ' ', skills) AS text
    FROM staged_jobs WHERE job_id IS NOT NULL
)
SELECT DISTINCT id AS job_id, unnest(found) AS skill FROM {{skills_in_texts}}
