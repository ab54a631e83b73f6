WITH lists AS (
    SELECT job_id, list(skill_id ORDER BY skill_id) AS ids
    FROM (SELECT DISTINCT * FROM stored_job_skills) JOIN stored_skills USING (skill_id)
    WHERE skill_name IN (SELECT maps_to FROM match_rules WHERE rule_set = 'skill')
    GROUP BY job_id
)
SELECT job_id, date_posted, coalesce(ids, []) AS skill_ids
FROM stored_jobs LEFT JOIN lists USING (job_id)
WHERE date_posted IS NULL OR date_posted >= DATE '2025-06-01'
