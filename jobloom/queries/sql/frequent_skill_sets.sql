WITH RECURSIVE links AS {{jobs_with_each_skill}},
subsets AS (
    SELECT job_id, [skill] AS skills FROM links
    UNION ALL
    SELECT job_id, list_append(skills, skill) FROM subsets JOIN links USING (job_id) WHERE skill > skills[-1]
)
SELECT array_to_string(skills, '; ') AS skill_set, len(skills)::INTEGER AS set_size, count(*) AS job_count,
       count(*) / (SELECT count(*) FROM stored_jobs) AS job_share
FROM subsets
WHERE len(skills) >= 2
GROUP BY skills
HAVING job_count >= 5 AND job_count >= (SELECT 0.002 * count(*) FROM stored_jobs)
