WITH texts AS (
    SELECT job_id AS id, concat(job_title, ' ', job_category, ' ', job_description, ' ', skills) AS text
    FROM {{clean_postings}}
)
SELECT row_number() OVER (ORDER BY skill) AS skill_id, skill, count(DISTINCT id) AS job_count
FROM (SELECT id, unnest(found) AS skill FROM {{skills_in_texts}})
GROUP BY skill
