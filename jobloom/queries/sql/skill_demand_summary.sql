SELECT skill_id, skill, count(DISTINCT job_id) AS job_count FROM {{bridge_with_ids}} GROUP BY 1, 2
