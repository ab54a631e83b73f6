WITH incoming AS {{incoming_jobs}},
cells_before AS (
    FROM (SELECT COLUMNS(*)::VARCHAR FROM stored_jobs) UNPIVOT INCLUDE NULLS (old_value FOR name IN (* EXCLUDE (job_id)))
), cells_after AS (
    FROM (SELECT COLUMNS(*)::VARCHAR FROM incoming) UNPIVOT INCLUDE NULLS (new_value FOR name IN (* EXCLUDE (job_id)))
), compared AS (
    SELECT job_id, list(name ORDER BY name) FILTER (old_value IS DISTINCT FROM new_value) AS differing
    FROM cells_before JOIN cells_after USING (job_id, name) GROUP BY job_id
)
SELECT job_id, if(differing IS NULL, 'unchanged', 'changed') AS change_type, coalesce(differing, []) AS changed_columns
FROM compared
UNION ALL SELECT job_id, 'added', [] FROM incoming ANTI JOIN stored_jobs USING (job_id)
UNION ALL SELECT job_id, 'removed', [] FROM stored_jobs ANTI JOIN incoming USING (job_id)
