WITH lists AS (
    SELECT job_id, list(DISTINCT skill_id ORDER BY skill_id) AS ids
    FROM staged_job_skills JOIN {{merge_skill_dimension}} ON skill = skill_name
    GROUP BY job_id
)
SELECT jobs.*, coalesce(ids, []) AS skill_ids FROM {{incoming_jobs}} jobs LEFT JOIN lists USING (job_id)
