WITH vocabulary AS (
    SELECT maps_to AS skill_name, min(rule_id) AS place, 'vocabulary' AS origin
    FROM match_rules WHERE rule_set = 'skill' GROUP BY 1
), staged AS (
    SELECT DISTINCT skill, NULL, 'staged' FROM staged_job_skills
    WHERE skill IS NOT NULL AND skill NOT IN (SELECT skill_name FROM vocabulary)
)
SELECT skill_id, skill_name, 'stored' AS origin FROM stored_skills
UNION ALL
SELECT (SELECT coalesce(max(skill_id), 0) FROM stored_skills) + row_number() OVER (ORDER BY place NULLS LAST, skill_name),
       skill_name, origin
FROM (FROM vocabulary UNION ALL FROM staged)
WHERE skill_name NOT IN (SELECT skill_name FROM stored_skills)
