WITH texts AS (
    SELECT load_seq AS id, concat(job_title, ' ', job_category, ' ', job_description, ' ', skills) AS text FROM staged_jobs
)
SELECT load_seq, job_id, array_to_string(found, '; ') AS skills, coalesce(len(found), 0)::INTEGER AS skill_count
FROM staged_jobs LEFT JOIN {{skills_in_texts}} ON id = load_seq
