SELECT DISTINCT job_id, skill_id, false AS added FROM stored_job_skills
UNION ALL
SELECT *, true FROM (
    SELECT job_id, skill_id FROM staged_job_skills JOIN stored_skills ON skill = skill_name
    WHERE job_id IN (SELECT job_id FROM {{upsert_jobs}})
    EXCEPT SELECT job_id, skill_id FROM stored_job_skills
)
