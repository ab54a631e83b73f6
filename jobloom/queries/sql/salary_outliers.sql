WITH compared AS (
    SELECT job_id, job_category, experience_level, salary, salary_avg, count(*) OVER peers AS peer_count,
           median(salary_avg::DECIMAL(18, 3)) OVER peers AS middle
    FROM stored_jobs WHERE salary_avg IS NOT NULL
    WINDOW peers AS (PARTITION BY job_category, experience_level)
)
SELECT * EXCLUDE (middle), middle::DOUBLE AS peer_median,
       CASE WHEN salary_avg > 4 * middle THEN 'high' WHEN 4 * salary_avg < middle THEN 'low' END AS direction
FROM compared
WHERE peer_count >= 3 AND direction IS NOT NULL
